"""Queries that run the operators with production settings, as functions of ``(spark, data_dir)``.

Each query runs over full tables in a data directory. Where SQL can express the result, or its
exactly reproducible part, a DuckDB reference query follows the function and tests compare the two.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.llm import warc
from daytally.llm.bpe import decode_documents, encode_documents
from daytally.llm.bpe_model import BpeModel
from daytally.llm.decontamination import find_contamination
from daytally.llm.documents import read_corpus_table
from daytally.llm.language_model import LanguageModel
from daytally.llm.license_templates import BASE_PHRASES
from daytally.llm.licenses import scan_licenses
from daytally.llm.line_dedup import deduplicate_lines
from daytally.llm.near_dedup import find_near_duplicates
from daytally.llm.quality import classify_quality, select_trusted_ids
from daytally.llm.toxicity import ToxicityModel
from daytally.sources.scratch import create_scratch_path

_LOWERED_SQL = "translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NORMALIZED_WORDS_SQL = (
    rf"regexp_extract_all({_LOWERED_SQL}, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+')"
)
_WHITESPACE_WORDS_SQL = rf"regexp_extract_all({_LOWERED_SQL}, '[^\x20\x09-\x0D]+')"


def _list_digest(values: Column) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), ","), 256)


def _is_in_fold(fold_index: int, folds: int) -> Column:
    """Return whether ``doc_id`` hashes to the given fold. Null ids belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(fold_index)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under a trigram model trained on 6 of 7 folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(2, folds=7)
    model, scores = LanguageModel.train_and_score(
        docs, ~is_held_out, create_scratch_path(spark, "model")
    )
    return scores.select(
        "doc_id",
        is_held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.known.tokens).cast("long").alias("train_tokens"),
        F.col("unigram_score").alias("base_score"),
        "score",
    )


UNIGRAM_SCORES_SQL = f"""
WITH tokens AS (
    SELECT doc_id, crc32(doc_id::VARCHAR) % 7 = 2 AS held_out,
           unnest(list_append({_WHITESPACE_WORDS_SQL}, '')) AS token
    FROM documents
),
counts AS (SELECT token, count(*) AS c FROM tokens WHERE NOT held_out GROUP BY token),
totals AS (SELECT coalesce(sum(c), 0)::BIGINT AS n, count(*) AS v FROM counts)
SELECT doc_id, held_out, count(*) AS n_tokens, count(c) AS n_known, n AS train_tokens,
       sum(log10((coalesce(c, 0) + 1) / (n + v + 1))) AS base_score
FROM tokens LEFT JOIN counts USING (token), totals
GROUP BY doc_id, held_out, n
"""


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability from a model trained on 4 of 5 label folds."""
    docs = read_corpus_table(spark, data_dir, "documents")
    is_held_out = _is_in_fold(0, folds=5)
    labels = read_corpus_table(spark, data_dir, "labels").where(~is_held_out)
    predicted = (F.col("score") >= 0.5).cast("int").alias("predicted")
    scores = ToxicityModel.train(docs, labels).score(docs)
    return scores.select("doc_id", is_held_out.alias("held_out"), "score", predicted)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's word overlap with the benchmark and the items it matches."""
    docs = read_corpus_table(spark, data_dir, "documents")
    contamination = find_contamination(
        docs, read_corpus_table(spark, data_dir, "benchmark")
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        _list_digest(F.sort_array(F.col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


CONTAMINATION_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
items AS (SELECT item_id, {_NORMALIZED_WORDS_SQL} AS words, least(len(words), 13) AS n FROM benchmark),
windows AS (
    SELECT item_id, n,
           unnest([words[i + 1:i + n] FOR i IN range(len(words) - n + 1)]) AS passage
    FROM items WHERE n > 0
),
places AS (
    SELECT doc_id, n, unnest(range(len(words) - n + 1)) AS start,
           unnest([words[i + 1:i + n] FOR i IN range(len(words) - n + 1)]) AS passage
    FROM docs, (SELECT DISTINCT n FROM windows)
),
hit_words AS (
    SELECT doc_id, item_id::VARCHAR AS item, unnest(range(start, start + n)) AS word
    FROM places JOIN windows USING (n, passage)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(DISTINCT word) AS n_hit,
       count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM docs LEFT JOIN hit_words USING (doc_id)
GROUP BY doc_id
"""


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to scratch WARC files, read them back and return each record's metadata."""
    path = create_scratch_path(spark, "archives")
    pages = read_corpus_table(spark, data_dir, "pages")
    warc.write_archives(pages, path)
    id_type = pages.schema["page_id"].dataType
    is_revisit = F.col("record_type") == "revisit"
    content_length = F.col("http_headers")["content-length"].cast("long")
    return warc.read_archives(spark, path).select(
        F.url_decode(warc.header(warc.PAGE_HEADER)).cast(id_type).alias("page_id"),
        F.when(is_revisit, content_length)
        .otherwise(F.length("payload"))
        .alias("payload_bytes"),
        F.substring_index(warc.header("WARC-Payload-Digest"), ":", -1).alias(
            "payload_digest"
        ),
        "record_type",
        F.url_decode(warc.header(warc.REFERRED_PAGE_HEADER))
        .cast(id_type)
        .alias("refers_to"),
        "url",
    )


PAGE_RECORDS_SQL = """
SELECT page_id, strlen(coalesce(html, '')) AS payload_bytes,
       if(page_id = min(page_id) OVER copies, 'response', 'revisit') AS record_type,
       nullif(min(page_id) OVER copies, page_id) AS refers_to
FROM pages WINDOW copies AS (PARTITION BY coalesce(html, ''))
"""


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """BPE-encode and decode each document, returning digests of the token ids and decoded text."""
    model = BpeModel.load()
    encoded = encode_documents(
        read_corpus_table(spark, data_dir, "documents"), model
    ).withColumns(
        {
            "n_tokens": F.size("token_ids").cast("long"),
            "ids_sha256": _list_digest(F.col("token_ids")),
        }
    )
    passthrough_columns = ["doc_id", "n_tokens", "ids_sha256"]
    decoded = decode_documents(encoded, model, keep=passthrough_columns)
    return decoded.select(
        *passthrough_columns, F.sha2("text", 256).alias("decoded_sha256")
    )


TEXT_DIGESTS_SQL = (
    "SELECT doc_id, sha256(coalesce(text, '')) AS decoded_sha256 FROM documents"
)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document with exact and near-duplicates of earlier lines removed."""
    return deduplicate_lines(read_corpus_table(spark, data_dir, "documents"))


def license_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document names or quotes, and the positions of base phrases."""

    def concat_labels(spans_column: str) -> Column:
        return F.array_join(
            F.sort_array(F.array_distinct(F.col(spans_column)["label"])), ","
        )

    base_names = [template.name for template in BASE_PHRASES]
    return (
        scan_licenses(read_corpus_table(spark, data_dir, "documents"))
        .withColumn(
            "base", F.filter("spans", lambda span: span["template"].isin(base_names))
        )
        .select(
            "doc_id",
            "n_words",
            F.size("base").cast("long").alias("n_base"),
            F.array_min("base.start").cast("long").alias("first_word"),
            F.array_max("base.start").cast("long").alias("last_word"),
            concat_labels("base").alias("base_labels"),
            concat_labels("spans").alias("labels"),
            F.coalesce(F.array_max("spans.similarity"), F.lit(0.0)).alias("score"),
        )
    )


BASE_PHRASE_POSITIONS_SQL = f"""
WITH docs AS (SELECT doc_id, {_NORMALIZED_WORDS_SQL} AS words FROM documents),
phrases (phrase, label) AS (
    VALUES (['under', 'the', 'mit', 'license'], 'mit'),
           (['apache', 'license', 'version', '2'], 'apache-2'),
           (['cc', 'by', 'nc'], 'cc-by-nc')
),
places AS (
    SELECT doc_id, label,
           unnest([i FOR i IN range(len(words)) IF words[i + 1:i + len(phrase)] = phrase]) AS start
    FROM docs, phrases WHERE list_has_all(words, phrase)
)
SELECT doc_id, any_value(len(words)) AS n_words, count(start) AS n_base,
       min(start) AS first_word, max(start) AS last_word,
       coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (doc_id)
GROUP BY doc_id
"""


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 80%."""
    return find_near_duplicates(
        read_corpus_table(spark, data_dir, "documents"), shingle_words=4
    )


NEAR_DUPLICATE_GROUPS_SQL = f"""
WITH RECURSIVE docs AS (SELECT doc_id, {_WHITESPACE_WORDS_SQL} AS words FROM documents),
shingles AS (
    SELECT DISTINCT doc_id,
           unnest([words[i + 1:i + 4] FOR i IN range(greatest(len(words) - 3, 1))]) AS shingle
    FROM docs WHERE len(words) > 0
),
sizes AS (
    SELECT doc_id, count(shingle) AS n FROM docs LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
),
overlap AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS shared
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
),
links AS (
    SELECT one, other
    FROM overlap JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared >= 80 * (a.n + b.n - shared)
),
reach (doc_id, reached) AS (
    SELECT doc_id, doc_id FROM docs
    UNION SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, doc_id = component_id AS kept
FROM sizes JOIN reach USING (doc_id)
GROUP BY doc_id, n
"""


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's perplexity under a model of trusted text, and whether it passes."""
    trusted_ids = select_trusted_ids(read_corpus_table(spark, data_dir, "labels"))
    return classify_quality(
        read_corpus_table(spark, data_dir, "documents"), trusted_ids
    )
