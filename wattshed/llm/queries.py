"""Named queries that each apply one operator to a directory of corpus tables and return a result for every row.

Queries that train a model hold out one fold of the documents for evaluation.
"""

from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wattshed.llm.bpe import BytePairModel, encode_and_decode
from wattshed.llm.corpus import in_fold, read_corpus, get_tokenizer_path
from wattshed.llm.decontamination import flag_contaminated
from wattshed.llm.exact_dedup import find_exact_duplicates
from wattshed.llm.html_extraction import extract_main_text
from wattshed.llm.jaccard_join import find_near_duplicates
from wattshed.llm.language_id import (
    LanguageModel,
    PieceTrie,
    identify_languages,
    train_language_model,
)
from wattshed.llm.line_dedup import drop_common_lines
from wattshed.llm.suffix_tree import score_texts, train_suffix_tree
from wattshed.llm.toxicity import score_toxicity, train_toxicity_model
from wattshed.llm.url_filter import ALLOW, BLOCK, apply_url_rules
from wattshed.sources.frames import create_local_df

TOKEN_VOCABULARY_FILE = "word_bpe_49k.json"
PIECE_VOCABULARY_FILE = "byte_bpe_multi_50k.tiktoken"

# (held-out fold, number of folds) for each model.
LANGUAGE_FOLD = (1, 3)
SCORING_FOLD = (0, 10)
TOXICITY_FOLD = (0, 5)

# Default URL rules as (host, path prefix, verdict).
URL_RULES = (
    ("org", "/", ALLOW),
    ("example.org", "/es/", BLOCK),
    ("example.org", "/en/1", BLOCK),
    ("com", "/fr/", ALLOW),
    ("com", "/de/", BLOCK),
)


def decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that leak a benchmark item, either verbatim or with different numbers, names or units."""
    return flag_contaminated(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines common to many documents and return each document's line counts and a digest of the remaining text."""
    deduped_df = drop_common_lines(read_corpus(spark, data_dir, "documents"))
    return deduped_df.select(
        "doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256")
    )


def url_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply the default URL rules to each page. URLs that match no rule are allowed."""
    rules_df = create_local_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(read_corpus(spark, data_dir, "pages"), rules_df)


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts_df = extract_main_text(read_corpus(spark, data_dir, "pages"))
    return texts_df.withColumn("n_chars", F.length("text").cast("bigint"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and digests of its token IDs and decoded text."""
    return tokenize_with_digests(read_corpus(spark, data_dir, "documents")).drop(
        "packed_ids"
    )


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each document to the one retained among all documents with identical text."""
    return find_exact_duplicates(read_corpus(spark, data_dir, "documents"))


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of each document."""
    docs_df = read_corpus(spark, data_dir, "documents")
    predictions_df = identify_languages(docs_df, train_default_language_model(docs_df))
    return predictions_df.select(
        "doc_id", in_fold(*LANGUAGE_FOLD).alias("held_out"), "lang_pred", "score"
    )


def jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to its near-duplicate cluster."""
    return find_near_duplicates(read_corpus(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def lm_scoring(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under a suffix tree model of the corpus and a unigram baseline."""
    docs_df = read_corpus(spark, data_dir, "documents")
    is_held_out = in_fold(*SCORING_FOLD)
    tree = train_suffix_tree(docs_df.where(~is_held_out))
    train_tokens = F.lit(tree.total_tokens).cast("bigint").alias("train_tokens")
    return score_texts(docs_df, tree).select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )


def toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic."""
    docs_df = read_corpus(spark, data_dir, "documents")
    is_held_out = in_fold(*TOXICITY_FOLD)
    model = train_toxicity_model(
        docs_df, read_corpus(spark, data_dir, "labels").where(~is_held_out)
    )
    predicted_label = (F.col("score") >= 0.5).cast("int").alias("predicted")
    return score_toxicity(docs_df, model).select(
        "doc_id", is_held_out.alias("held_out"), "score", predicted_label
    )


def train_default_language_model(docs_df: DataFrame) -> LanguageModel:
    piece_trie = PieceTrie.from_file(get_tokenizer_path(PIECE_VOCABULARY_FILE))
    return train_language_model(docs_df.where(~in_fold(*LANGUAGE_FOLD)), piece_trie)


def tokenize_with_digests(docs_df: DataFrame) -> DataFrame:
    tokenized_df = encode_and_decode(
        docs_df, BytePairModel.from_file(get_tokenizer_path(TOKEN_VOCABULARY_FILE))
    )
    digest_cols = F.sha2("packed_ids", 256).alias("ids_sha256"), F.sha2(
        "decoded", 256
    ).alias("decoded_sha256")
    return tokenized_df.select("doc_id", "n_tokens", *digest_cols, "packed_ids")


def get_reference_sql(query_name: str) -> str:
    """Return DuckDB SQL that computes the named query's expected result from the corpus tables, where SQL can express it."""
    return (
        resources.files(__package__)
        .joinpath(f"{query_name}.sql")
        .read_text(encoding="utf-8")
    )
