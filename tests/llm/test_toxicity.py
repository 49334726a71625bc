"""Test toxicity features against hand-computed values and the classifier on held-out texts. Slurs are synthetic."""

import random

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest

from daytally.llm.toxicity import ToxicityModel
from daytally.llm.toxicity_features import extract_dense_features
from daytally.llm.toxicity_lexicons import NUM_FOLDS, LearnedLexicon
from tests.llm.corpora import make_edge_case_rows, to_multiset, documents, generate_text

SLURS = [f"grubnok{suffix}" for suffix in ("", "s", "er", "ing", "ish", "ed")]


def features(*texts):
    empty_lexicon = LearnedLexicon(
        pd.Index([], dtype="int64"), np.zeros((1, NUM_FOLDS + 1))
    )
    dense_features = extract_dense_features(
        pa.array(texts), empty_lexicon, np.zeros(len(texts), int)
    )
    return {name: values.tolist() for name, values in dense_features.items()}


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, toxic int")


def make_document_text(doc_id):
    words = generate_text(doc_id, 80).split()
    rng = random.Random(doc_id)
    for _ in range(3 if doc_id % 6 == 0 else 0):
        words[rng.randrange(80)] = rng.choice(SLURS)
    return " ".join(words)


def test_features_match_hand_computed_values():
    actual = features(
        "YOU are an idiot!", "what a 1d10t, $tupid", "", "thank you", "idiot"
    )
    assert actual["insult_density"] == [1 / 4, 2 / 4, 0, 0, 1]
    assert actual["second_person_proximity"] == [1 / 3, 0, 0, 0, 0]
    assert actual["obfuscation_rate"] == [0, 4 / 4, 0, 0, 0]
    assert actual["capital_rate"] == [3 / 17, 0, 0, 0, 0]
    assert actual["exclamation_rate"] == [1 / 4, 0, 0, 0, 0]
    assert all(values == [0] for values in features("").values())


def test_features_are_independent_of_other_texts_in_batch():
    texts = ["you 1", "diot a1", "1d10t", "", "!"]
    batch_features = features(*texts)
    for index, text in enumerate(texts):
        assert features(text) == {
            name: [values[index]] for name, values in batch_features.items()
        }


def test_unlisted_slurs_are_learned_and_detected_in_held_out_texts(spark):
    long_toxic_doc = (999, f"{generate_text(1, 3000)} {' '.join(SLURS)}")
    rows = (
        [(n, make_document_text(n)) for n in range(400)]
        + [long_toxic_doc]
        + make_edge_case_rows()
    )
    label_rows = [(n, int(n % 6 == 0)) for n in range(300)] + [
        (1, None),
        (None, 1),
        (6, 1),
        (-1, 0),
    ]
    docs_df = documents(spark, rows)
    scores = (
        ToxicityModel.train(docs_df, labels(spark, label_rows)).score(docs_df).collect()
    )
    assert to_multiset([row.doc_id] for row in scores) == to_multiset(
        [row[0]] for row in rows
    )
    assert all(0 <= row.score <= 1 for row in scores)
    flagged_ids = {row.doc_id for row in scores if row.score >= 0.5}
    assert flagged_ids == {999, *range(0, 400, 6)}


@pytest.mark.parametrize("known", [[], [(1, 0), (2, 0)]])
def test_flags_nothing_without_toxic_examples(spark, known):
    docs_df = documents(spark, [(1, "a"), (2, None)])
    scores = ToxicityModel.train(docs_df, labels(spark, known)).score(docs_df).collect()
    assert [0 < row.score < 0.5 for row in scores] == [True, True]


def test_trains_with_one_example_per_class(spark):
    docs_df = documents(spark, [(1, "good day"), (2, "you idiot")])
    scores = (
        ToxicityModel.train(docs_df, labels(spark, [(1, 0), (2, 1)]))
        .score(docs_df)
        .collect()
    )
    assert [0 <= row.score <= 1 for row in scores] == [True, True]
