"""Merkle trees over a text's paragraphs and sections, built with DataFrame functions only.

Each line is a paragraph, hashed from its sentences so that single-paragraph texts can also match
partially. Sections use content-defined chunking: a section ends after a blank line or a paragraph
whose hash is below a threshold, so an insertion affects only the section that contains it.
Equal root hashes mean equal texts. When roots differ, only the differing sections are compared.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from daytally.llm.documents import text_or_empty

# A paragraph whose hash sorts below this value ends a section (one in eight on average).
_SECTION_BOUNDARY_THRESHOLD = "2"

_SENTENCE_BOUNDARY_PATTERN = "(?= )(?<=[.!?])|(?<=[。！？])"


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Return each row's ``doc_id`` and the :func:`merkle_tree` of its text as ``tree``.

    A null text is treated as empty, so its tree has a single empty paragraph.
    """
    return docs.select("doc_id", merkle_tree(text_or_empty()).alias("tree"))


def locate_edits(old_df: DataFrame, new_df: DataFrame) -> DataFrame:
    """Diff two outputs of :func:`fingerprint_documents` by ``doc_id``, without reading the texts.

    Each row of ``new_df`` gets ``is_new`` (its id is not in ``old_df``), ``is_equal``, ``likeness``,
    and the indexes of the paragraphs ``removed`` from the old text and ``added`` to the new one.
    A new document has a ``likeness`` of 0 and null paragraph lists; a null id is always new.
    Duplicate ids in ``old_df`` are resolved by keeping the tree with the smallest root hash.
    """
    old_trees = (
        old_df.dropna(subset="doc_id")
        .groupBy("doc_id")
        .agg(F.min("tree").alias("earlier"))
    )
    old, new = F.col("earlier"), F.col("tree")
    return (
        new_df.select("doc_id", "tree")
        .join(old_trees, "doc_id", "left")
        .select(
            "doc_id",
            old.isNull().alias("is_new"),
            old["root"].eqNullSafe(new["root"]).alias("is_equal"),
            F.when(old.isNotNull(), likeness(old, new))
            .otherwise(0.0)
            .alias("likeness"),
            F.when(old.isNotNull(), paragraphs_only_in(old, new)).alias("removed"),
            F.when(old.isNotNull(), paragraphs_only_in(new, old)).alias("added"),
        )
    )


def merkle_tree(text: Column) -> Column:
    """Build a struct holding a text's ``root`` hash and ``sections``.

    Each section has a ``hash``, the zero-based index of its ``first`` paragraph and its
    ``paragraphs``. Each paragraph has a ``hash`` and ``leaves``, one per sentence, formatted as
    ``<hash>:<length + 1>``.
    """
    paragraphs = F.transform(F.split(text, "\n"), _build_paragraph_node)
    return _let(
        _let(paragraphs, _build_section_nodes),
        lambda sections: F.struct(
            _node_hash("root", sections["hash"]).alias("root"),
            sections.alias("sections"),
        ),
    )


def likeness(tree: Column, other: Column) -> Column:
    """Return the length-weighted Dice similarity of two trees' distinct leaves, from 0 to 1."""
    leaves, other_leaves = (
        F.array_distinct(F.flatten(_flatten_paragraphs(node["sections"])["leaves"]))
        for node in (tree, other)
    )
    shared_length = 2 * _length(F.array_intersect(leaves, other_leaves))
    total_length = _length(leaves) + _length(other_leaves)
    return F.when(tree["root"] == other["root"], 1.0).otherwise(
        shared_length / total_length
    )


def paragraphs_only_in(tree: Column, other: Column) -> Column:
    """Return the indexes of paragraphs unique to ``tree``, comparing only the differing sections."""

    def unmatched_indexes(section: Column, other_hashes: Column) -> Column:
        def index_if_unmatched(paragraph: Column, index: Column) -> Column:
            return F.when(
                ~_sorted_array_contains(other_hashes, paragraph["hash"]),
                section["first"] + index,
            )

        return F.array_compact(F.transform(section["paragraphs"], index_if_unmatched))

    return _let(
        F.sort_array(_flatten_paragraphs(_sections_only_in(other, tree))["hash"]),
        lambda other_hashes: F.flatten(
            F.transform(
                _sections_only_in(tree, other),
                lambda section: unmatched_indexes(section, other_hashes),
            )
        ),
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once however often ``body`` references it."""
    return F.transform(F.array(value), body)[0]


def _node_hash(level: str, content: Column) -> Column:
    """Hash ``content`` prefixed with its level name, so that text cannot collide with inner nodes."""
    return F.sha2(F.concat_ws(" ", F.lit(level), content), 256)


def _build_paragraph_node(text: Column) -> Column:
    def build_leaf(sentence: Column) -> Column:
        return F.concat_ws(
            ":", _node_hash("sentence", sentence), F.length(sentence) + 1
        )

    return _let(
        F.transform(F.split(text, _SENTENCE_BOUNDARY_PATTERN), build_leaf),
        lambda leaves: F.struct(
            _node_hash("paragraph", leaves).alias("hash"), leaves.alias("leaves")
        ),
    )


def _build_section_nodes(paragraphs: Column) -> Column:
    def section_end(paragraph: Column, index: Column) -> Column:
        is_last = index + 1 == F.size(paragraphs)
        is_blank = paragraph["leaves"][0].endswith(":1")
        return F.when(
            is_last | is_blank | (paragraph["hash"] < _SECTION_BOUNDARY_THRESHOLD),
            index + 1,
        )

    def build_section(start: Column, end: Column) -> Column:
        children = F.slice(paragraphs, start + 1, end - start)
        section_hash = _node_hash("section", children["hash"])
        return F.struct(
            section_hash.alias("hash"),
            start.alias("first"),
            children.alias("paragraphs"),
        )

    return _let(
        F.array_compact(F.transform(paragraphs, section_end)),
        lambda ends: F.transform(
            ends,
            lambda end, index: build_section(
                F.coalesce(F.get(ends, index - 1), F.lit(0)), end
            ),
        ),
    )


def _sections_only_in(tree: Column, other: Column) -> Column:
    return _let(
        F.sort_array(other["sections"]["hash"]),
        lambda hashes: F.filter(
            tree["sections"], lambda node: ~_sorted_array_contains(hashes, node["hash"])
        ),
    )


def _sorted_array_contains(sorted_array: Column, value: Column) -> Column:
    """Binary-search an ascending array, avoiding quadratic cost on texts with many paragraphs."""

    def advance(position: Column, bit: Column) -> Column:
        candidate = position + F.pow(2, bit).cast("int")
        return F.when(
            F.try_element_at(sorted_array, candidate) < value, candidate
        ).otherwise(position)

    bits = F.sequence(F.floor(F.log2(F.size(sorted_array) + 1)), F.lit(0))
    return F.get(sorted_array, F.aggregate(bits, F.lit(0), advance)).eqNullSafe(value)


def _flatten_paragraphs(sections: Column) -> Column:
    return F.flatten(sections["paragraphs"])


def _length(leaves: Column) -> Column:
    return F.aggregate(
        leaves,
        F.lit(0).cast("long"),
        lambda total, leaf: total + F.substring_index(leaf, ":", -1).cast("long"),
    )
