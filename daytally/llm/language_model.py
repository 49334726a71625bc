"""Text scoring with a word trigram model stored as sharded Elias-Fano tries.

The model keeps every training trigram, so it grows with the corpus and is never broadcast.
Each block of documents partitions its distinct trigrams by shard and emits one packed row per
shard. During training, each shard's task builds its trie from these rows. During scoring, a task
memory-maps the trie and looks the trigrams up, and the results are shuffled back to their block.
"""

from __future__ import annotations

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass
from itertools import groupby, pairwise
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from daytally.errors import DaytallyError
from daytally.llm import storage
from daytally.llm.documents import text_or_empty
from daytally.llm.ngram_trie import Trie
from daytally.llm.packing import pack, unpack
from daytally.llm.tasks import Columns, iter_rows, map_arrow_batches
from daytally.llm.token_blocks import (
    END_TOKEN_HASH,
    TokenBlock,
    build_hashed_blocks,
    with_word_ids,
    count_hashed_words,
)
from daytally.llm.trigram_estimates import (
    QUANTISATION_STEP,
    UNKNOWN_WORD_ID,
    WordCounts,
    backoff,
    build_shard,
    quantise,
    compute_backoff_probabilities,
)
from daytally.llm.words import lengths_to_offsets, expand_ranges
from daytally.llm.workspace import Workspace, join_lookup_table, store, tuned
from daytally.operators.ordering import number_rows
from daytally.operators.skew import get_split_count, get_shuffle_partitions
from daytally.sources.files import StoragePath

# Building a shard takes about 150 bytes of memory per token.
TOKENS_PER_SHARD = 2**20

# These rows are megabytes wide, so read them one at a time.
_WIDE_ROW_CONF = {"spark.sql.parquet.columnarReaderBatchSize": "1"}

# Sentinel below every trie value. Lookup results are encoded as offsets from it.
_NOT_FOUND = -(2**14)


@dataclass(frozen=True)
class LanguageModel:
    """A stored trigram model. Texts are tokenized by splitting on ASCII whitespace, lowercasing A-Z
    and appending one end token.
    """

    folder: StoragePath
    known: WordCounts
    end_id: int

    @classmethod
    def train(
        cls, docs: DataFrame, path: str, tokens_per_shard: int = TOKENS_PER_SHARD
    ) -> LanguageModel:
        """Train on the full text of every row and save the model to ``path``, which must not exist.

        A null text is treated as empty and yields one end token. Duplicate rows each count. With
        no input rows, the vocabulary is empty and every text gets a probability of 1.
        """
        with Workspace(docs.sparkSession) as workspace:
            return cls._train(
                _select_texts(docs, F.lit(True)), path, tokens_per_shard, workspace
            )[0]

    @classmethod
    def train_and_score(
        cls,
        docs: DataFrame,
        train_filter: Column,
        path: str,
        tokens_per_shard: int = TOKENS_PER_SHARD,
    ) -> tuple[LanguageModel, DataFrame]:
        """:meth:`train` on the rows matching ``train_filter``, then :meth:`score` all rows.

        The texts are read, tokenized and joined with the vocabulary once for both steps.
        """
        with Workspace(docs.sparkSession) as workspace:
            model, blocks = cls._train(
                _select_texts(docs, train_filter), path, tokens_per_shard, workspace
            )
            return model, model._score(blocks, workspace)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LanguageModel:
        folder = StoragePath(spark, path)
        metadata = (folder / "model.json").read_json()
        counts, last_ids = (
            np.array(metadata[name], np.int64) for name in ("counts", "last_ids")
        )
        word_counts = WordCounts(
            counts, last_ids, metadata["documents"], metadata["shards"]
        )
        return cls(folder, word_counts, metadata["end_id"])

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_tokens``, ``n_known`` and two log10 probabilities for each row.

        ``score`` uses the full model, while ``unigram_score`` ignores context. A null text is
        treated as empty, and duplicate rows are preserved.
        """
        with Workspace(docs.sparkSession) as workspace:
            with Workspace(docs.sparkSession) as staging:
                hashed_blocks = staging.store(
                    build_hashed_blocks(_select_texts(docs, F.lit(False)))
                )
                blocks = self._recode(hashed_blocks, staging, workspace)
            return self._score(blocks, workspace)

    @classmethod
    def _train(
        cls, texts: DataFrame, path: str, tokens_per_shard: int, workspace: Workspace
    ) -> tuple[LanguageModel, DataFrame]:
        """Train and save a model, returning it along with all texts encoded as blocks of word ids."""
        spark = texts.sparkSession
        folder = StoragePath(texts.sparkSession, path)
        if folder.exists():
            raise DaytallyError(f"{path} exists already")
        with Workspace(spark) as staging, tuned(spark):
            hashed_blocks = staging.store(build_hashed_blocks(texts))
            counts = staging.store(count_hashed_words(hashed_blocks))
            vocabulary = number_rows(counts, [-F.col("count"), F.col("word")], "id")
            vocabulary.write.parquet((folder / "vocabulary").path)
            model = cls._of_vocabulary(folder, tokens_per_shard)
            blocks = model._recode(hashed_blocks, staging, workspace)
        with tuned(spark, _WIDE_ROW_CONF):
            model._build_shards(blocks).write.parquet((folder / "manifest").path)
        metadata = {
            name: np.asarray(value).tolist()
            for name, value in asdict(model.known).items()
        }
        folder.publish_json("model.json", {**metadata, "end_id": model.end_id})
        return model, blocks

    def _recode(
        self, hashed_blocks: DataFrame, staging: Workspace, workspace: Workspace
    ) -> DataFrame:
        blocks = with_word_ids(hashed_blocks, self._vocabulary(), staging)
        with tuned(workspace.spark, _WIDE_ROW_CONF):
            return workspace.store(blocks)

    def _score(self, blocks: DataFrame, workspace: Workspace) -> DataFrame:
        with tuned(workspace.spark, _WIDE_ROW_CONF):
            return store(self._add_up(blocks, workspace.store(self._answers(blocks))))

    @classmethod
    def _of_vocabulary(
        cls, folder: StoragePath, tokens_per_shard: int
    ) -> LanguageModel:
        vocabulary = folder.spark.read.parquet((folder / "vocabulary").path)
        count_groups = (
            vocabulary.groupBy("count")
            .agg(F.max("id").alias("id"))
            .toArrow()
            .sort_by("id")
        )
        counts = count_groups["count"].to_numpy()
        last_ids = count_groups["id"].to_numpy()
        end_token = vocabulary.where(F.col("word") == END_TOKEN_HASH).first() or {
            "count": 0,
            "id": UNKNOWN_WORD_ID,
        }
        num_shards = int(counts @ np.diff(last_ids, prepend=0)) // tokens_per_shard + 1
        return cls(
            folder,
            WordCounts(counts, last_ids, end_token["count"], num_shards),
            end_token["id"],
        )

    def _vocabulary(self) -> DataFrame:
        return self.folder.spark.read.parquet((self.folder / "vocabulary").path).drop(
            "count"
        )

    def _build_shards(self, blocks: DataFrame) -> DataFrame:
        """Write the tries and return a manifest with the ``file`` of each non-empty ``shard``."""
        word_counts = self.known
        end_id = self.end_id
        tries_uri = (self.folder / "tries").uri

        def count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for block in map(TokenBlock.of, iter_rows(batches)):
                if block.trains.any():
                    yield _counts_by_shard(block, word_counts)

        def write_shard(rows: pa.Table) -> pa.Table:
            columns, _ = _unpack_grams(rows["grams"].to_pylist())
            with storage.new_file(tries_uri, ".trie") as (name, stream):
                build_shard(*columns, word_counts, end_id).write(stream)
            return pa.table({"shard": rows["shard"][:1], "file": [name]})

        return (
            map_arrow_batches(
                blocks.drop("doc_ids"), count_trigrams, "shard long, grams binary"
            )
            .repartition(get_shuffle_partitions(blocks), "shard")
            .groupBy("shard")
            .applyInArrow(write_shard, "shard long, file string")
        )

    def _answers(self, blocks: DataFrame) -> DataFrame:
        """Look up each block's distinct trigrams, returning ``values`` per ``block`` and ``shard``."""
        word_counts = self.known
        tries_uri = (self.folder / "tries").uri

        def build_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for row in iter_rows(batches):
                block = TokenBlock.of(row)
                trigrams, shards, _ = _route_trigrams(
                    block, _count_by_key(block.trigram_keys())[0], word_counts
                )
                lookups = _pack_grams_by_shard(shards, trigrams)
                yield {"block": [row["block"]] * len(lookups["shard"]), **lookups}

        def run_lookups(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
            for batch in batches:
                results = []
                for file, rows in groupby(batch.to_pylist(), itemgetter("file")):
                    results += _look_up(
                        file and f"{tries_uri}/{file}", [row["grams"] for row in rows]
                    )
                yield {
                    "block": batch["block"],
                    "shard": batch["shard"],
                    "values": results,
                }

        lookups = map_arrow_batches(
            blocks.drop("doc_ids"),
            build_lookups,
            "block long, shard long, grams binary",
        )
        manifest = self.folder.spark.read.parquet((self.folder / "manifest").path)
        # When the model has few shards, salt the partition key to spread each over several tasks.
        salt = F.pmod(
            F.xxhash64("block"),
            F.lit(math.ceil(get_split_count(blocks) / word_counts.shards)),
        )
        partitioned_lookups = (
            join_lookup_table(lookups, manifest, "shard", spread_by="block")
            .repartition(get_shuffle_partitions(blocks), "shard", salt)
            .sortWithinPartitions("shard")
        )
        return map_arrow_batches(
            partitioned_lookups, run_lookups, "block long, shard long, values binary"
        )

    def _add_up(self, blocks: DataFrame, lookup_results: DataFrame) -> DataFrame:
        word_counts, end_id = self.known, self.end_id
        # Add the back-off weights not yet counted for the first token's two end-token-only contexts.
        initial_backoff = 2 * np.log10(
            backoff(word_counts.documents, word_counts.documents)
        )

        def score_block(block_table: pa.Table, results: pa.Table) -> pa.Table:
            block = TokenBlock.of(block_table.drop("doc_ids").to_pylist()[0])
            keys, key_indexes = np.unique(block.trigram_keys(), return_inverse=True)
            values = np.empty(len(keys), np.int64)
            values[_argsort_by_shard(_route_trigrams(block, keys, word_counts)[1])] = (
                _NOT_FOUND
                + np.concatenate(
                    [
                        unpack(packed)[0]
                        for packed in results.sort_by("shard")["values"].to_pylist()
                    ]
                )
            )
            values = values[key_indexes]
            fallbacks = quantise(
                compute_backoff_probabilities(block.ids, word_counts, end_id)
            )
            values = np.where(values == _NOT_FOUND, fallbacks[block.codes], values)
            counts = word_counts.of(block.ids)
            unigram_scores = np.log10(word_counts.probability(counts))
            return pa.table(
                {
                    "doc_id": block_table["doc_ids"][0].values,
                    "n_tokens": block.lengths,
                    "n_known": block.sum_by_document(np.sign(counts)[block.codes]),
                    "unigram_score": block.sum_by_document(unigram_scores[block.codes]),
                    "score": initial_backoff
                    + QUANTISATION_STEP * block.sum_by_document(values),
                }
            )

        id_type = blocks.schema["doc_ids"].dataType.elementType.simpleString()
        score_schema = "n_tokens long, n_known long, unigram_score double, score double"
        grouped_blocks, grouped_results = (
            df.repartition(get_shuffle_partitions(df), "block").groupBy("block")
            for df in (blocks, lookup_results)
        )
        return grouped_blocks.cogroup(grouped_results).applyInArrow(
            score_block, f"doc_id {id_type}, {score_schema}"
        )


def _select_texts(docs: DataFrame, train_filter: Column) -> DataFrame:
    is_training = train_filter.eqNullSafe(True).alias("trains")
    return docs.select("doc_id", text_or_empty().alias("text"), is_training)


def _count_by_key(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    return np.unique(keys, return_counts=True)


def _route_trigrams(
    block: TokenBlock, keys: np.ndarray, word_counts: WordCounts
) -> tuple[list[np.ndarray], np.ndarray, np.ndarray]:
    """Return each trigram's word ids, its shard and the number of salt buckets for its bigram."""
    codes = block.trigram_codes(keys)
    word_salt_counts = word_counts.salts(word_counts.of(block.ids))
    salt_counts = np.minimum(word_salt_counts[codes[0]], word_salt_counts[codes[1]])
    w, v, u = trigrams = [block.ids[word_codes] for word_codes in codes]
    return trigrams, word_counts.shard(w, v, u % salt_counts), salt_counts


def _counts_by_shard(block: TokenBlock, word_counts: WordCounts) -> Columns:
    """Pack a block's trigram counts by shard. Each shard of a salted bigram also gets its total count."""
    keys, counts = _count_by_key(
        block.trigram_keys()[np.repeat(block.trains, block.lengths)]
    )
    (w, v, u), shards, salt_counts = _route_trigrams(block, keys, word_counts)
    starts = np.flatnonzero(np.diff(w, prepend=-1) | np.diff(v, prepend=-1))
    bigram_counts = np.add.reduceat(counts, starts)
    bigrams, salt = expand_ranges(
        np.where(salt_counts[starts] > 1, salt_counts[starts], 0)
    )
    bigram_shard_keys = bigrams * word_counts.shards + word_counts.shard(
        w[starts[bigrams]], v[starts[bigrams]], salt
    )
    bigrams, bigram_shards = np.divmod(np.unique(bigram_shard_keys), word_counts.shards)
    totals = (
        w[starts[bigrams]],
        v[starts[bigrams]],
        np.full(len(bigrams), UNKNOWN_WORD_ID),
        bigram_counts[bigrams],
    )
    columns = [
        np.append(*parts) for parts in zip((w, v, u, counts), totals, strict=True)
    ]
    return _pack_grams_by_shard(np.append(shards, bigram_shards), columns)


def _argsort_by_shard(shards: np.ndarray) -> np.ndarray:
    return np.argsort(shards.astype(np.min_scalar_type(shards.max())), kind="stable")


def _pack_grams_by_shard(shards: np.ndarray, columns: Sequence[np.ndarray]) -> Columns:
    """Return one row of packed ``grams`` per ``shard``.

    The first column is nearly sorted, so it is XOR delta-encoded.
    """
    order = _argsort_by_shard(shards)
    starts = np.flatnonzero(np.diff(shards[order], prepend=-1))
    packed = []
    for start, end in pairwise([*starts, len(order)]):
        first, *others = (column[order[start:end]] for column in columns)
        packed.append(pack(first ^ np.append(0, first[:-1]), *others))
    return {"shard": shards[order[starts]], "grams": packed}


def _unpack_grams(rows: Sequence[bytes]) -> tuple[list[np.ndarray], np.ndarray]:
    """Decode rows from :func:`_pack_grams_by_shard` into concatenated columns and row offsets."""
    parts = [
        (np.bitwise_xor.accumulate(first), *others)
        for first, *others in map(unpack, rows)
    ]
    columns = [np.concatenate(column) for column in zip(*parts, strict=True)]
    return columns, lengths_to_offsets([len(part[0]) for part in parts])


def _look_up(trie_uri: str | None, rows: Sequence[bytes]) -> list[bytes]:
    """Return the packed trie values for each row of trigrams. ``trie_uri`` is None for an empty shard."""
    paths, offsets = _unpack_grams(rows)
    values = np.full(offsets[-1], _NOT_FOUND)
    if trie_uri:
        values = Trie.view(storage.map_file(trie_uri)).longest_match(paths, _NOT_FOUND)
    return [pack(values[start:end] - _NOT_FOUND) for start, end in pairwise(offsets)]
