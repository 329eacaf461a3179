"""Normalise texts into templates: lowercased words with typed placeholders for numbers, names and units."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from wattshed.llm.chunks import to_list_array, sizes_to_offsets
from wattshed.llm.words import LETTERS, mix64, split_words, window_hashes

WORD, NUMBER, NAME, UNIT = range(4)

# English number words.
NUMBER_WORDS = """
    zero one two three four five six seven eight nine ten eleven twelve thirteen fourteen fifteen sixteen seventeen
    eighteen nineteen twenty thirty forty fifty sixty seventy eighty ninety hundred thousand million billion dozen
""".split()
# Symbols treated as units regardless of position.
UNIT_SYMBOLS = "$ € £ ¥ % ° °c °f".split()
# Words treated as units after a number, with an optional plural "s": length, mass, volume, time, currency, etc.
UNIT_WORDS = """
    mm cm m km millimeter millimetre centimeter centimetre meter metre kilometer kilometre inch inches ft foot feet
    yd yard mi mile mg g kg milligram gram kilogram ton tonne oz ounce lb pound ml l milliliter millilitre liter litre
    cup pint quart gallon s sec second min minute h hr hour day week month year cent dollar euro yen usd eur gbp
    percent degree mph kph w kw mw kwh mwh watt v kv volt amp joule calorie kb mb gb byte acre hectare
""".split()

# Digits and ASCII unit symbols get separate byte classes, so "$5" and "5kg" each split into two tokens.
TOKEN_CLASSES = bytes(
    2 if byte in b"0123456789" else 3 if byte in b"$%" else LETTERS[byte]
    for byte in range(256)
)
NON_ASCII_PUNCTUATION_PATTERN = r"[^\x00-\x7F\pL\pM\pN\p{Sc}°]"
CAPITALISED_PATTERN = r"^\p{Lu}.*\p{Ll}"
# A window with fewer plain words would match any numeric table, so its placeholder values must match as well.
MIN_PLAIN_WORDS = 3


@dataclass(frozen=True)
class Templates:
    """The template tokens of a batch of texts.

    ``symbols`` holds word hashes or placeholder types. ``fillers`` holds hashed placeholder values, or 0 for words.
    """

    symbols: np.ndarray
    fillers: np.ndarray
    offsets: np.ndarray

    def window_hashes(self, width: int) -> np.ndarray:
        """Hash the window starting at each token. Windows near the end of a text extend into the next text."""
        hashes = window_hashes(self.symbols, width)
        cumulative_words = sizes_to_offsets(self.fillers == 0)
        generic_starts = np.flatnonzero(
            cumulative_words[width:] - cumulative_words[:-width] < MIN_PLAIN_WORDS
        )
        for shift in range(width):
            hashes[generic_starts] = mix64(
                hashes[generic_starts] + self.fillers[generic_starts + shift]
            )
        return hashes

    def locate(self, starts: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the ``starts`` whose windows lie within a single text, and the indices of those texts."""
        text_indices = np.searchsorted(self.offsets, starts, side="right") - 1
        in_text = starts + width <= self.offsets[text_indices + 1]
        return starts[in_text], text_indices[in_text]

    def packed_fillers(self, starts: np.ndarray, width: int) -> list[bytes]:
        return [
            window.tobytes()
            for window in self.fillers[starts[:, None] + np.arange(width)]
        ]


def canonicalise(texts: pa.Array) -> Templates:
    """Convert texts to templates, dropping punctuation and treating any capitalised word as a name.

    Adjacent placeholders of the same type are merged, so "Mary Ann" and "1,250.50" each become one placeholder.
    """
    tokens = split_words(
        pc.replace_substring_regex(texts, NON_ASCII_PUNCTUATION_PATTERN, " "),
        TOKEN_CLASSES,
    )
    distinct_tokens, token_ids = tokens.distinct()
    hashes, types, may_be_unit = (
        column.take(token_ids)
        for column in _classify_tokens(distinct_tokens.cast(pa.string()))
    )

    is_adjacent = tokens.starts - np.roll(tokens.ends, 1) <= 1
    is_adjacent[tokens.offsets[tokens.offsets < len(types)]] = False
    types[may_be_unit & is_adjacent & (np.roll(types, 1) == NUMBER)] = UNIT

    is_placeholder = types != WORD
    run_starts = np.flatnonzero(
        ~(is_placeholder & is_adjacent & (types == np.roll(types, 1)))
    )
    symbols = np.where(is_placeholder, types, hashes)[run_starts]
    value_hashes = np.add.reduceat(hashes * is_placeholder, run_starts)
    return Templates(symbols, value_hashes, np.searchsorted(run_starts, tokens.offsets))


def _classify_tokens(
    tokens: pa.StringArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's lowercase hash, its type ignoring context, and whether it is a unit after a number."""
    lowercased = pc.utf8_lower(tokens)

    def is_in(words: list[str]) -> np.ndarray:
        return pc.is_in(lowercased, pa.array(words)).to_numpy(False)

    is_number = pc.utf8_is_numeric(tokens).to_numpy(False) | is_in(NUMBER_WORDS)
    is_name = pc.match_substring_regex(tokens, CAPITALISED_PATTERN).to_numpy(False)
    types = np.select(
        [is_number, is_in(UNIT_SYMBOLS), is_name], [NUMBER, UNIT, NAME], WORD
    ).astype(np.uint8)
    joined_text = pc.binary_join(
        to_list_array(lowercased, np.array([0, len(lowercased)])), " "
    )
    return (
        split_words(joined_text).hashes(),
        types,
        is_in([*UNIT_WORDS, *(f"{unit}s" for unit in UNIT_WORDS)]),
    )
