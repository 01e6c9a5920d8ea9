"""Small synthetic corpora for tests."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.comparing import create_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "ONE",
    "Two  words\n",
    "It's 12345, isn't it?!  Yes...\n\n\tand 'twas I'LL",
    "ΟΔΟΣ İstanbul Straße cafe\u0301 É é ñ",
    "no\u00a0break \u00a0 em\u2003 space\u3000 \u0085 next\u2028 line \x1c \x00 end  ",
    "日本語のテキスト 😀😀 हिन्दी , ok",
    "a<|endoftext|>b <|endoftext|> c.<|startoftext|><|endoftext|> <|endoftext",
    "x" * 30_000,
]

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = """row document copy shuffle_key draw table size rate weight share score label name
    value set_id block first ids start length offset tier step device host paths payload digest
    record scan findings n_tokens kept cell distance group position statistics content""".split()


def prose(seed: int, num_words: int) -> str:
    """Generate sentences of synthetic words, determined by ``seed``."""
    rng = random.Random(seed)
    syllables = "ta ri mo ke lun sa vi or pel dua ni es".split()

    def generate_word() -> str:
        if rng.random() < 0.3:
            return rng.choice(["the", "of", "and", "a", "to", "in"])
        return "".join(rng.choices(syllables, k=rng.randint(1, 4))) + rng.choice(
            [*[""] * 9, "."]
        )

    return " ".join(generate_word() for _ in range(num_words))


def replace_random_words(text: str, seed: int, num_replacements: int) -> str:
    """Return the text with ``num_replacements`` randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), num_replacements):
        words[index] = f"edit{rng.randrange(10**9)}"
    return " ".join(words)


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    """Add string columns whose names could break an operator's column resolution."""
    extra_columns = (
        lit(name).alias(name) for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]
    )
    return df.select("*", *extra_columns)


def create_documents_df(spark: SparkSession, rows) -> DataFrame:
    """Create a multi-partition DataFrame from ``(doc_id, text)`` rows, plus conflicting columns."""
    documents = create_df(spark, list(rows), "doc_id bigint, text string")
    return with_conflicting_columns(documents.repartition(3))
