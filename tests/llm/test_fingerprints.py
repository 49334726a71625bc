"""Compare Merkle trees with a reference implementation and check the edits they locate."""

import re
from hashlib import sha256

import pytest

from daytally.llm.fingerprints import fingerprint_documents, locate_edits
from tests.llm.corpora import make_edge_case_rows, to_multiset, documents, generate_text

PARAGRAPHS = [generate_text(seed, 12) for seed in range(200)]


def reference_root_hash(text):
    def hash_parts(*parts):
        return sha256(" ".join(parts).encode()).hexdigest()

    sections = [[]]
    for paragraph in (text or "").split("\n"):
        sentences = re.split("(?<=[.!?])(?= )", paragraph)
        leaves = [
            f"{hash_parts('sentence', sentence)}:{len(sentence) + 1}"
            for sentence in sentences
        ]
        sections[-1].append(hash_parts("paragraph", *leaves))
        if not paragraph or sections[-1][-1][0] in "01":
            sections.append([])
    return hash_parts(
        "root", *(hash_parts("section", *section) for section in sections if section)
    )


def trees(spark, rows):
    return fingerprint_documents(documents(spark, rows))


def test_root_hashes_match_iff_texts_are_equal(spark):
    texts = [
        "a\nb",
        "a\nb",
        "b\na",
        "a\nb\n",
        "a\n\nb",
        "ab",
        "\n",
        "A. B? C",
        "A.\n B? C",
    ]
    rows = [*enumerate(texts), *make_edge_case_rows()]
    actual = trees(spark, rows).select("doc_id", "tree.root").collect()
    assert to_multiset(actual) == to_multiset(
        (doc_id, reference_root_hash(text)) for doc_id, text in rows
    )
    assert len({row.root for row in actual}) == len({text or "" for _, text in rows})


def test_insertion_changes_only_its_section_hash(spark):
    rows = [(0, "\n".join(PARAGRAPHS)), (1, "\n".join(["new", *PARAGRAPHS]))]
    before, after = (
        set(row[0]) for row in trees(spark, rows).select("tree.sections.hash").collect()
    )
    assert len(before) > 10 and len(before ^ after) <= 2


def test_tree_diff_locates_edits(spark):
    text = "\n".join(PARAGRAPHS)
    edited = [*PARAGRAPHS[:20], "new", *PARAGRAPHS[20:90], "other", *PARAGRAPHS[91:199]]
    before_df = trees(
        spark, [(1, text), (1, text), (2, None), (3, "x\nA. B"), (None, "x")]
    )
    after_df = trees(
        spark, [(1, "\n".join(edited)), (2, ""), (3, "x\nA. C"), (4, "x"), (None, "x")]
    )
    assert locate_edits(before_df, after_df).orderBy("doc_id").collect() == [
        (None, True, False, 0.0, None, None),
        (1, False, False, pytest.approx(0.995, abs=0.002), [90, 199], [20, 91]),
        (2, False, True, 1.0, [], []),
        (3, False, False, 5 / 8, [1], [1]),
        (4, True, False, 0.0, None, None),
    ]
    assert locate_edits(before_df, trees(spark, [])).collect() == []
