"""Tests for benchmark decontamination. The questions defined here are synthetic."""

from tests.llm.support import documents, make_edge_case_rows, prose, read_sample_rows
from tests.support import get_sample_data_dir, values
from wattshed.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from wattshed.llm.queries import decontamination
from wattshed.sources.frames import create_local_df

QUESTION_TEMPLATE = (
    "{0} carries {2} {4} of flour to the mill, where {1} takes away {3} {4} and pays {0} with {5}{2} in coins. "
    "How many {4} does {0} still owe to {1} now?"
)
BENCHMARK_ITEM = QUESTION_TEMPLATE.format("Anna", "Ben", 48, 12, "kg", "$")
SHORT_BENCHMARK_ITEM = "what colour has a ripe quince"


def benchmark(spark):
    items = [
        (1, BENCHMARK_ITEM),
        (1, BENCHMARK_ITEM),
        (2, SHORT_BENCHMARK_ITEM),
        (3, "x"),
        (4, None),
        (None, ""),
        (5, "1 a 2 a 3 % 4 % 5 % 6 %"),
    ]
    return create_local_df(spark, items, "item_id bigint, text string")


def embed_in_prose(text, num_prefix_words=30):
    return f"{prose(text, num_prefix_words)}. {text} {prose(num_prefix_words, 30)}"


def test_detects_only_copies_and_consistent_substitutions(spark, either_scale):
    substituted_item = QUESTION_TEMPLATE.format(
        "Mary Ann", "Émile", "1,250.5", "twenty five", "pounds", "€"
    )
    inconsistent_item = (
        "Carl carries 1 kg of flour to the mill, where Dora takes away 2 tons and pays Emil with $3 in coins. "
        "How many kg does Fritz still owe to Gus now?"
    )
    cases = {
        "verbatim": (BENCHMARK_ITEM, (1, False)),
        "upper case, other punctuation": (
            BENCHMARK_ITEM.upper().replace(", ", " — "),
            (1, False),
        ),
        "a long passage": (" ".join(BENCHMARK_ITEM.split()[:15]), (1, False)),
        "short item": (SHORT_BENCHMARK_ITEM, (2, False)),
        "substituted": (substituted_item, (1, True)),
        "substituted, with a word added": (
            substituted_item.replace("takes away", "takes right away"),
            (1, True),
        ),
        "substituted twice": (
            f"{substituted_item} then {QUESTION_TEMPLATE.format('Ben', 'Anna', 5, 6, 'kg', '$')}",
            (1, True),
        ),
        "inconsistent slots": (inconsistent_item, None),
        "a short passage": (" ".join(BENCHMARK_ITEM.split()[:9]), None),
        "other figures": ("9 a 8 a 7 % 6 % 5 % 4 %", None),
    }
    docs = documents(spark, [embed_in_prose(text) for text, _ in cases.values()])
    leaks = values(
        find_leaks(docs, benchmark(spark)), "doc_id", "item_id", "reparameterised"
    )
    actual = {
        list(cases)[doc_id]: (item_id, reparameterised)
        for doc_id, item_id, reparameterised in leaks
    }
    assert actual == {
        name: expected for name, (_, expected) in cases.items() if expected
    }


def test_evaluates_edge_case_rows_independently(spark):
    contaminated_rows = [
        (1004, BENCHMARK_ITEM),
        (None, embed_in_prose(BENCHMARK_ITEM, 50_000)),
        (7, SHORT_BENCHMARK_ITEM),
        (7, SHORT_BENCHMARK_ITEM),
    ]
    split_item_rows = [(8, "what colour has"), (9, "a ripe quince")]
    docs = (
        documents(spark, [*make_edge_case_rows(), *contaminated_rows, *split_item_rows])
        .coalesce(1)
        .sortWithinPartitions("doc_id")
    )
    flags = values(flag_contaminated(docs, benchmark(spark)), "doc_id", "contaminated")
    assert len(flags) == docs.count()
    assert [doc_id for doc_id, contaminated in flags if contaminated] == [
        None,
        7,
        7,
        1004,
    ]
    assert values(drop_contaminated(docs, benchmark(spark))) == [
        row for row in values(docs) if row[:2] not in contaminated_rows
    ]


def test_flags_sample_documents_containing_benchmark_items(spark):
    items = [row["text"] for row in read_sample_rows("benchmark")]
    text_by_id = {row["doc_id"]: row["text"] for row in read_sample_rows("documents")}
    expected_ids = {
        doc_id
        for doc_id, text in text_by_id.items()
        if any(item in text for item in items)
    }
    flagged_df = decontamination(spark, get_sample_data_dir("sf0.01")).where(
        "contaminated"
    )
    assert (
        expected_ids
        and {doc_id for (doc_id,) in values(flagged_df, "doc_id")} == expected_ids
    )
