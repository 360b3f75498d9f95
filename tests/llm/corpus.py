"""Small test corpora. All prose is generated from syllables, and the junk text is deliberately corrupted."""

import random
import re

from pyspark.sql import DataFrame, SparkSession

DOCUMENT_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at en es of or ing".split(),
    "de": "ge ver ung keit sch ein ü ö ä ber lich ach zu pf tz heit".split(),
    "fr": "eau eux é è oi ou ment ier que aux ç ê elle tre ai pa".split(),
}
SHORT_WORDS = {
    "en": "the of and a to in is".split(),
    "de": "der die und im zu".split(),
    "fr": "le la de et un".split(),
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two words",
    "Two words",
    "TWO\tWORDS\n",
    "a b c a b c a b c",
    "no\u00a0break\u2003spaces \x1c stay\x85inside words",
    "ÀÉÎ İstanbul ΣΊΣΥΦΟΣ straße",
    "日本語のテキスト 🙂 \U0001f468\u200d\U0001f469 e\u0301",
    "nul\x00byte and #*$%&|<> 12 34",
    "same line\nother line\nsame line\n\n\nsame line\r\n",
    "x" * 5000,
]


def extract_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def prose(seed: int, words: int = 120, lang: str = "en") -> str:
    """Generate text from stop words and synthetic words, with a few sentences per line."""
    rng = random.Random(seed)
    parts = []
    for _ in range(words):
        synthetic_word = "".join(rng.choices(SYLLABLES[lang], k=rng.randint(2, 4)))
        word = rng.choice(SHORT_WORDS[lang]) if rng.random() < 0.35 else synthetic_word
        starts_sentence = not parts or parts[-1].rstrip().endswith(".")
        separator = rng.choices([" ", ", ", ". ", ".\n"], [85, 6, 6, 3])[0]
        parts.append((word.capitalize() if starts_sentence else word) + separator)
    return "".join(parts).rstrip()


def junk(seed: int, words: int = 120) -> str:
    """Generate low-quality text: symbol-heavy, all caps, menu-like or repetitive."""
    clean_words = extract_words(prose(seed, words))
    variants = [
        " ".join(word + "#$%&"[len(word) % 4] * 3 for word in clean_words),
        " ".join(f"{word.upper()}!!" for word in clean_words),
        " | ".join(word for word in clean_words if len(word) > 4),
        " ".join(word for word in clean_words[: words // 15] for _ in range(15)),
    ]
    return variants[seed % len(variants)]


def make_docs_df(spark: SparkSession, texts: list[str | None]) -> DataFrame:
    """Build a documents DataFrame with sequential ``doc_id`` values starting at 0."""
    return spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")


def collect_sorted_by_id(df: DataFrame) -> list:
    return df.orderBy("doc_id").collect()
