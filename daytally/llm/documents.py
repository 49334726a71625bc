"""Document helpers shared by all operators: keys, word tokenisation and filtering."""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm.workspace import broadcast_if_few_rows, store

# Digits, ASCII letters and all non-ASCII characters.
_WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]++"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from ``data_dir``."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def text_or_empty(text_col: str = "text") -> Column:
    return F.coalesce(F.col(text_col), F.lit(""))


def document_key() -> Column:
    """Return a composite key that identifies a document even if its id is null or not unique.

    Keys sort by id, nulls last. Rows share a key only if both their id and text are equal.
    """
    return F.struct(
        F.col("doc_id").isNull().alias("lacks_id"),
        F.col("doc_id"),
        F.xxhash64(text_or_empty()).alias("text_hash"),
    )


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select only ``doc`` (the :func:`document_key`) and ``text``, treating null text as empty."""
    return docs.select(document_key().alias("doc"), text_or_empty().alias("text"))


def digest(text: Column | str) -> Column:
    """Return the text's SHA-256 truncated to 128 bits: cheap to shuffle, unlikely to collide."""
    return F.unhex(F.substring(F.sha2(text, 256), 1, 32))


def normalized_words(text: Column | str) -> Column:
    """Lowercase A-Z and split the text into words on ASCII whitespace and punctuation."""
    lowered = F.translate(text, ascii_uppercase, ascii_lowercase)
    return F.regexp_extract_all(lowered, F.lit(_WORD_PATTERN), 0)


def normalized_word_count(text: Column | str) -> Column:
    """Count the :func:`normalized_words` without building the array."""
    return F.regexp_count(text, F.lit(_WORD_PATTERN)).cast("long")


def explode_word_positions(df: DataFrame, position_col: str) -> DataFrame:
    """Emit one row per index of ``words`` as ``position_col``, or one with null if there are none.

    With an inner explode, Spark would tokenise every text a second time to filter out empty arrays.
    """
    return df.select("*", F.posexplode_outer("words").alias(position_col, "word")).drop(
        "word"
    )


def shingle_hash_at(position_col: str, width: int) -> Column:
    """Hash ``width`` consecutive ``words`` starting at ``position_col``; null if fewer remain."""
    start = F.col(position_col)
    words = [F.get("words", start + offset) for offset in range(width)]
    return F.when(start + width <= F.size("words"), F.xxhash64(*words))


def sample_ids(labelled: DataFrame, limit: int) -> DataFrame:
    """Sample up to ``limit`` rows of a narrow table by hashing their unique ``doc_id``.

    The result has a broadcast hint, which is safe because ``limit`` bounds its size.
    """
    sample = (
        labelled.dropna(subset="doc_id")
        .orderBy(F.xxhash64("doc_id"), "doc_id")
        .limit(limit)
    )
    return F.broadcast(sample)


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` whose key is not in ``keys.doc``, preserving all columns."""
    excluded_keys = broadcast_if_few_rows(store(keys.select("doc")))
    return docs.join(excluded_keys, document_key() == excluded_keys["doc"], "left_anti")
