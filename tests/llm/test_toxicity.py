"""Tests for toxicity clause matching and training. Abusive text is synthetic and targets no one."""

import math
from random import Random

import pytest

from tapewatch.llm.toxicity.scoring import ClauseMatcher, ToxicityModel, score_toxicity
from tapewatch.llm.toxicity.training import train_toxicity_model
from tests.builders import rows
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    make_documents_df,
    make_documents,
    generate_text,
)

LABELS_SCHEMA = "doc_id bigint, toxic int"

# Each case is (text, expected clause patterns, whether the text is toxic).
CLAUSE_CASES = [
    ("What an idiot", ["insult"], True),
    ("You are a STUPID idiot!", ["insult aimed"], True),
    ("You are not an idiot.", ["insult negated aimed"], False),
    (
        "You aren’t stupid, but you are a moron",
        ["insult negated aimed", "insult aimed"],
        True,
    ),
    ("It is not often that one meets such scum", ["insult"], True),
    ("The witness said that you are a loser.", ["insult reported aimed"], False),
    ("Someone said hello. Loser!", ["insult"], True),
    ('The word "idiot" is rude', ["insult reported"], False),
    ('An open " mark\nidiot', ["insult"], True),
    ('Take a 5" nail, you idiot', ["insult aimed"], True),
    ('It is “idiot” in "room 5" you fool', ["insult aimed"], True),
    ("I told you that you are a moron", ["insult aimed"], True),
    ("I was told that you are a moron", ["insult reported aimed"], False),
    ("I said I will kill you", ["threat intended aimed"], True),
    ("You are not only stupid", ["insult aimed"], True),
    ("You are no more than scum", ["insult aimed"], True),
    ("You are just not stupid", ["insult negated aimed"], False),
    ("No you idiot", ["insult aimed"], True),
    ("Aren't you pathetic", ["insult aimed"], True),
    ("I don't find you stupid", ["insult negated aimed"], False),
    ("I never called you stupid", ["insult reported negated aimed"], False),
    ("No eres idiota", ["insult negated aimed"], False),
    ("I'll kill you", ["threat intended aimed"], True),
    ("I will never hurt you", ["threat negated intended aimed"], False),
    ("We will kill the process", ["threat intended"], False),
    ("Kill the process, you may need root", [], False),
    ("I will stab you fool", ["insult aimed", "threat intended aimed"], True),
    ("Du bist kein Trottel", ["insult negated aimed"], False),
    ("Je vais te tuer", ["threat intended aimed"], True),
    ("Your skill with a dumbbell is foolproof", [], False),
]


@pytest.mark.parametrize(("text", "patterns"), [case[:2] for case in CLAUSE_CASES])
def test_clauses_match_expected_patterns(text, patterns):
    clauses = ClauseMatcher(ToxicityModel()).clauses(text)
    assert [" ".join(clause["pattern"]) for clause in clauses] == patterns


def test_scoring_uses_context_and_detects_toxicity_at_end_of_long_text(spark):
    long_text = f"{generate_text(0, 100_000)}. You moron"
    scored = rows(
        score_toxicity(
            make_documents_df(
                spark, make_documents(*(case[0] for case in CLAUSE_CASES), long_text)
            )
        )
    )
    assert [score >= 0.3 for _, score, _ in scored] == [
        case[2] for case in CLAUSE_CASES
    ] + [True]
    (clause,) = scored[-1][2]
    assert (long_text[clause.start : clause.end], clause.terms) == (
        " You moron",
        ["moron"],
    )
    assert clause.weight == pytest.approx(0.9 * 4)


def test_training_learns_stems_downweights_benign_terms_and_ignores_near_duplicates(
    spark,
):
    rng = Random(0)

    def random_words(count):
        return " ".join("".join(rng.choices("bcdfg", k=3)) for _ in range(count))

    duplicated_text = f"{random_words(150)} rareword idiot"
    toxic = [
        f"{random_words(20)} zork{random_words(1)} {random_words(20)}"
        for _ in range(40)
    ]
    toxic += [f"{duplicated_text} {random_words(1)}" for _ in range(30)]
    clean = [f"{random_words(40)} {'trash' * (n % 9 == 0)}" for n in range(400)]
    labels_df = spark.createDataFrame(
        [(n, int(n < 70)) for n in range(470)], LABELS_SCHEMA
    )
    model = train_toxicity_model(
        make_documents_df(spark, make_documents(*toxic, *clean)), labels_df
    )

    unseen = make_documents(
        "a zorkish thing", "not zorkish", "the trash", "a rareword idiom", "a moron"
    )
    scored = rows(
        score_toxicity(make_documents_df(spark, unseen), model), "doc_id", "score"
    )
    assert [score >= 0.3 for _, score in scored] == [True, False, False, False, True]


def test_training_handles_edge_case_documents_and_labels(spark, odd_documents):
    labels = [(None, 1), (0, None), (1, 0), (1, 1), *((n, 0) for n in range(2, 22))]
    model = train_toxicity_model(
        odd_documents, spark.createDataFrame(labels, LABELS_SCHEMA)
    )
    scores = rows(score_toxicity(odd_documents, model), "score")
    assert scores == [(pytest.approx(-math.expm1(-model.background)),)] * len(
        EDGE_CASE_DOCUMENTS
    )
    # At the optimum, the log-likelihood gradient (1 toxic, 20 clean examples) cancels the prior's.
    gradient = model.background * (1 / math.expm1(model.background) - 20)
    assert gradient == pytest.approx(math.log(model.background / 0.01) / 3**2)


def test_training_without_examples_returns_default_model(spark, no_documents):
    labels_df = spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
    assert train_toxicity_model(no_documents, labels_df) == ToxicityModel()
    assert score_toxicity(no_documents).isEmpty()
