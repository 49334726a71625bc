"""Test Kneser-Ney tables against the textbook recursion, and the classifier on synthetic low-quality text."""

from collections import Counter, defaultdict
from math import exp, log

import pyarrow as pa
import pytest

from daytally.llm import kneser_ney
from daytally.llm.kneser_ney import KneserNeyModel, estimate_discounts
from daytally.llm.quality import classify_quality, drop_low_quality
from daytally.llm.shape_tokens import END, START
from tests.llm.corpora import make_edge_case_rows, to_multiset, documents, generate_text


class ReferenceKneserNey:
    def __init__(self, tokenizer, order, texts):
        self.tokenizer, self.order = tokenizer, order
        observed = [gram for text in texts for gram in self.grams(text)]
        self.followers = defaultdict(dict)
        self.discounts = {}
        for n in range(1, order + 1):
            raw_counts = Counter(gram[-n:] for gram in observed)
            continuation_counts = Counter(
                longer[-n:] for longer in {gram[-n - 1 :] for gram in observed}
            )
            counts = {
                g: (
                    raw_counts[g]
                    if n == order or g[0] == START
                    else continuation_counts[g]
                )
                for g in raw_counts
            }
            counts_of_counts = Counter(counts.values())
            self.discounts[n] = [
                0,
                *estimate_discounts([counts_of_counts[k] for k in (1, 2, 3, 4)]),
            ]
            for gram, count in counts.items():
                self.followers[gram[:-1]][gram[-1]] = count

    def grams(self, text):
        tokens = [START] * self.order + self.tokenizer.tokens(pa.array([text]))[
            0
        ].tolist()[1:]
        return list(
            zip(*(tokens[1 + offset :] for offset in range(self.order)), strict=False)
        )

    def probability(self, gram):
        if not gram:
            return 1 / self.tokenizer.token_count
        next_token_counts = self.followers[gram[:-1]]
        lower_order_prob = self.probability(gram[1:])
        if not next_token_counts:
            return lower_order_prob
        discounts = self.discounts[len(gram)]
        count = next_token_counts.get(gram[-1], 0)
        discount_mass = sum(discounts[min(c, 3)] for c in next_token_counts.values())
        return (
            count - discounts[min(count, 3)] + discount_mass * lower_order_prob
        ) / sum(next_token_counts.values())

    def perplexity(self, text):
        grams = self.grams(text)
        return exp(-sum(log(self.probability(gram)) for gram in grams) / len(grams))


def test_estimates_discounts_from_counts_of_counts():
    assert estimate_discounts([100, 50, 20, 10]) == pytest.approx([0.5, 1.4, 2.0])


@pytest.mark.parametrize("order", [1, 3, 4])
def test_perplexity_from_joined_weights_matches_recursive_reference(
    spark, monkeypatch, order
):
    monkeypatch.setattr(kneser_ney, "FREQUENT_GRAMS", 50)
    training = [
        f"{generate_text(seed, 40)}. {generate_text(seed + 99, seed)}!"
        for seed in range(60)
    ]
    texts = [
        *training[:5],
        *[generate_text(500 + n, n) for n in range(12)],
        "NEW ### 42",
        "kaka " * 30,
    ]
    model = KneserNeyModel.train(documents(spark, list(enumerate(training))), order, 60)
    perplexities_df = model.perplexities(
        documents(spark, list(enumerate(texts))), ["doc_id"]
    )

    reference = ReferenceKneserNey(model.tokenizer, order, training)
    assert [
        row.perplexity for row in sorted(perplexities_df.collect())
    ] == pytest.approx([reference.perplexity(text) for text in texts], rel=1e-5)
    context = reference.grams(training[0])[3][:-1]
    tokens = range(END, END + model.tokenizer.token_count)
    assert sum(
        reference.probability((*context, token)) for token in tokens
    ) == pytest.approx(1)


def test_vocabulary_includes_every_repeated_word(spark):
    # Synthetic words that all have the same word shape.
    words = [f"w{number:06}" for number in range(40_000)]
    training = [
        " ".join(words[start : start + 100]) for start in range(0, len(words), 100)
    ]
    model = KneserNeyModel.train(documents(spark, list(enumerate(training * 2))))
    assert len(model.tokenizer.vocabulary) == len(words)
    texts = [training[0].replace("w", "q"), *training]
    perplexities_df = model.perplexities(
        documents(spark, list(enumerate(texts))), ["doc_id"]
    )
    oov_perplexity, *in_vocab_perplexities = [
        row.perplexity for row in sorted(perplexities_df.collect())
    ]
    assert oov_perplexity > 100 * max(in_vocab_perplexities)


def test_shape_probability_is_divided_among_out_of_vocabulary_words(spark):
    model = KneserNeyModel.train(
        documents(spark, [(1, "ka lo ka lo mi ne ru")]), order=1
    )
    docs_df = documents(spark, [(1, "ka lo"), (2, "zu")])
    token_perplexities, word_perplexities = (
        [
            row.perplexity
            for row in sorted(
                model.perplexities(docs_df, ["doc_id"], word_level).collect()
            )
        ]
        for word_level in (False, True)
    )
    assert word_perplexities == pytest.approx(
        [token_perplexities[0], 2 * token_perplexities[1]], rel=1e-5
    )


def test_rejects_low_quality_documents_using_per_language_thresholds(spark, any_scale):
    high_quality = [(n, generate_text(n, 200), "wide") for n in range(100)]
    high_quality += [
        (n, " ".join(w[:2] for w in generate_text(n, 200).split()), "narrow")
        for n in range(100, 160)
    ]
    low_quality = [
        (300, generate_text(300, 200).replace(" ", "### "), "wide"),
        (301, generate_text(301, 200).upper(), "rare"),
        (302, "kaka " * 200, None),
        (303, "kaka loka " * 100, "narrow"),
    ]
    rows = (
        high_quality
        + [(160, "Kaka loka", "wide")]
        + low_quality
        + make_edge_case_rows()
    )
    trusted_df = spark.createDataFrame(
        [(n,) for n in [*range(20, 150), 20, None, 999]], "doc_id long"
    )
    classified = classify_quality(documents(spark, rows), trusted_df).collect()
    assert to_multiset([row.doc_id] for row in classified) == to_multiset(
        [row[0]] for row in rows
    )
    retained_ids = {row.doc_id for row in classified if row.kept}
    assert retained_ids >= {*range(161), -6, -7, -8}
    assert not retained_ids & {300, 301, 302, 303, -1, -2, -3}
    thresholds = {row.lang: row.threshold for row in classified}
    assert thresholds["narrow"] < thresholds["wide"] / 2
    assert thresholds["rare"] == thresholds[None]


def test_empty_trusted_set_drops_only_documents_without_tokens(spark):
    docs_df = documents(spark, [(1, "### ???"), (1, "### ???"), (2, " "), (3, None)])
    filtered_df = drop_low_quality(docs_df, spark.createDataFrame([], "doc_id long"))
    assert to_multiset(filtered_df.collect()) == to_multiset(
        docs_df.where("doc_id = 1").collect()
    )
