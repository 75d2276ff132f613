from collections import Counter
from itertools import product
from string import ascii_lowercase

import numpy as np
import pyarrow as pa
import pytest

from forgepulse.llm.crf import sequence_start_mask, forward_backward
from forgepulse.llm.toxicity import (
    THRESHOLD,
    score_toxicity,
    train_tagger,
    train_toxicity_model,
)
from forgepulse.llm.words import ALPHANUMERIC_TABLE, TokenizedTexts
from tests.comparing import collect_rows
from tests.llm.corpora import EDGE_CASE_ROWS, TextGenerator, documents, labels

# Synthetic insults used as toxic tokens in these tests.
INSULTS = ["grobnak", "zilch", "vexmoo", "dröppel"]


def generate_labelled_corpus(seed, count):
    generator, rows = TextGenerator(seed), []
    for doc_id in range(count):
        words = generator.words(generator.randint(20, 120))
        for insult in (
            generator.sample(INSULTS, generator.randint(1, 3))
            if doc_id % 6 == 0
            else []
        ):
            words.insert(generator.randrange(len(words)), insult)
        rows.append((doc_id, " ".join(words)))
    return rows


@pytest.fixture(scope="module")
def model(spark):
    """Train with many duplicates of one toxic text, whose benign words must not be learned as toxic."""
    duplicates = [
        (-n, f"{TextGenerator(9).text(60, 'fr')} zilch grobnak") for n in range(1, 20)
    ]
    label_rows = [(n, int(n < 0 or n % 6 == 0)) for n in range(-19, 600)]
    label_rows += [(0, 1), (1, None), (None, 1), (9001, 1), (9004, 0), (77_777, 1)]
    docs_df = documents(
        spark, [*generate_labelled_corpus(1, 600), *duplicates, *EDGE_CASE_ROWS]
    )
    return train_toxicity_model(docs_df, labels(spark, label_rows), max_examples=400)


@pytest.mark.parametrize("coupling", [-3.0, 0.0, 2.5])
def test_marginals_match_brute_force_enumeration(coupling):
    lengths = np.array([0, 5, 1, 0, 8, 2])
    logits = np.random.default_rng(1).normal(0, 2, lengths.sum())
    marginals = forward_backward(logits, coupling, sequence_start_mask(lengths))
    for stop, length in zip(lengths.cumsum(), lengths):
        seq_slice = slice(stop - length, stop)
        tag_sequences = np.array(list(product([0, 1], repeat=length)))
        tagged_pairs = tag_sequences[:, 1:] * tag_sequences[:, :-1]
        weights = np.exp(
            tag_sequences @ logits[seq_slice] + coupling * tagged_pairs.sum(axis=1)
        )
        assert marginals.marked[seq_slice] == pytest.approx(
            weights @ tag_sequences / weights.sum()
        )
        assert marginals.continued[seq_slice][1:] == pytest.approx(
            weights @ tagged_pairs / weights.sum()
        )


def test_marginals_stay_finite_for_long_sequences_with_extreme_logits():
    logits = np.random.default_rng(1).choice([-99.0, 99.0], 100_001)
    tag_probs = forward_backward(
        logits, 12.0, sequence_start_mask(np.array([len(logits)]))
    ).marked
    assert tag_probs == pytest.approx((logits > 0).astype(float), abs=0.01)


def test_tagger_learns_context_dependent_toxicity(spark):
    generator = TextGenerator(1)
    sentences = [(None, None), (["a"], []), ([None], [True])]
    for n in range(300):
        bigram = ["zilch", "head"] if n % 3 == 0 else ["nice", "head"]
        tokens = [*generator.words(3), *bigram, "!", *generator.words(3)]
        sentences.append((tokens, [n % 3 == 0 and token in bigram for token in tokens]))
    tagged_df = spark.createDataFrame(
        sentences, "tokens array<string>, tags array<boolean>"
    )
    words = TokenizedTexts(pa.array(["an zilch head", "an head"]), ALPHANUMERIC_TABLE)
    tag_probs = train_tagger(tagged_df).marginals(words).marked
    assert (tag_probs > 0.5).tolist() == [False, True, True, False, False]


def test_classifies_unseen_documents_and_locates_toxic_spans(spark, model):
    rows = generate_labelled_corpus(2, 200)
    rows += [(204, "Été 🙂 «DRÖPPEL», zilch!"), (205, TextGenerator(9).text(60, "fr"))]
    texts = dict(rows)
    for doc_id, score, spans, _ in collect_rows(
        score_toxicity(documents(spark, rows), model)
    ):
        span_text = " ".join(
            texts[doc_id][span["start"] : span["end"]] for span in spans
        )
        assert (score >= THRESHOLD) == (doc_id % 6 == 0)
        if doc_id == 204:
            assert span_text == "DRÖPPEL», zilch"
        else:
            assert span_text.split() == [
                word for word in texts[doc_id].split() if word in INSULTS
            ]


@pytest.mark.parametrize("ending", ["", " {}"], ids=["exact", "numbered"])
def test_learns_rare_insult_despite_many_duplicates_of_long_toxic_text(spark, ending):
    # Both the rare insult and the long text of random letters are synthetic.
    generator, insult = TextGenerator(4), "quibzork"
    long_text = " ".join(
        "".join(generator.choices(ascii_lowercase, k=9)) for _ in range(2_000)
    )
    rows = generate_labelled_corpus(1, 594)
    rows += [
        (600 + 6 * n, f"{generator.text(50)} {insult} {generator.text(50)}")
        for n in range(6)
    ]
    rows += [(-6 * n, f"zilch {long_text}{ending.format(n)}") for n in range(1, 301)]
    labels_df = labels(spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows])
    model = train_toxicity_model(documents(spark, rows), labels_df)

    unseen_texts = [
        f"{generator.text(30)} {insult} {generator.text(30)}" for _ in range(20)
    ]
    predictions = model.predict(pa.array(unseen_texts))
    assert sum(predictions["score"] >= THRESHOLD) == len(unseen_texts)
    for text, spans in zip(unseen_texts, predictions["spans"].to_pylist()):
        assert [text[span["start"] : span["end"]] for span in spans] == [insult]


def test_duplicate_texts_do_not_affect_training_or_sampling(spark):
    def train_and_score(rows):
        labels_df = labels(
            spark, [(doc_id, int(doc_id % 6 == 0)) for doc_id, _ in rows]
        )
        model = train_toxicity_model(
            documents(spark, rows), labels_df, max_examples=100
        )
        return model.predict(
            pa.array([text for _, text in generate_labelled_corpus(2, 30)])
        )["score"]

    rows = generate_labelled_corpus(1, 200)
    duplicates = [(600 + 6 * n, rows[0][1]) for n in range(100)]
    assert train_and_score([*rows, *duplicates]) == pytest.approx(
        train_and_score(rows), rel=1e-3
    )


def test_scores_edge_case_rows_and_detects_insults_at_end_of_long_text(spark, model):
    long_text = TextGenerator(3).text(150_000)
    rows = [
        *EDGE_CASE_ROWS,
        (1, long_text),
        (2, f"{long_text} zilch an vexmoo an grobnak"),
    ]
    actual = collect_rows(
        score_toxicity(documents(spark, rows), model), "doc_id", "score", "spans.start"
    )
    assert Counter(row[0] for row in actual) == Counter(row[0] for row in rows)
    assert {doc_id for doc_id, score, _ in actual if score == 0} == {9001, 9002, 9003}
    assert [(row[0], row[2][0]) for row in actual if row[1] >= THRESHOLD] == [
        (2, len(long_text) + 1)
    ]


@pytest.mark.parametrize("rows", [[], [(1, "only clean words")]])
def test_scores_are_near_zero_without_toxic_training_examples(spark, rows):
    model = train_toxicity_model(documents(spark, rows), labels(spark, [(1, 0)]))
    scores = collect_rows(score_toxicity(documents(spark, rows), model), "score")
    assert [score < 0.01 for (score,) in scores] == [True] * len(rows)
