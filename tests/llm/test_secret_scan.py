"""Tests for secret scanning. All credentials are synthetic, generated from a seeded RNG."""

from __future__ import annotations

import random
import re
import string
from hashlib import sha256

import pytest
import regex
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler

from tallystar.llm.forest import bounded_sample, fit_forest
from tallystar.llm.secret_scan import (
    CANDIDATE_PATTERN,
    SecretModel,
    TrainingConfig,
    build_corpus_dictionary,
    find_candidates,
    fit_secret_model,
    scan_secrets,
    score_findings,
)
from tests.compare import sort_rows, physical_plan, rows
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose

FINDINGS_SCHEMA = (
    "candidate string, path string, before string, after string, is_secret boolean"
)
WORDS = (
    "account",
    "buffer",
    "client",
    "default",
    "event",
    "factory",
    "handler",
    "index",
    "manager",
    "request",
)


def key(
    rng: random.Random, alphabet: str = string.ascii_letters + string.digits
) -> str:
    return "".join(rng.choices(alphabet, k=rng.randint(20, 44)))


def generate_findings(seed: int, count: int) -> list[tuple]:
    """Generate labelled findings whose classes differ only in candidate text, surrounding context or file path."""
    rng = random.Random(seed)
    return [
        finding
        for _ in range(count)
        for finding in (
            (key(rng), "app/main.py", 'token = "', '"', True),
            (key(rng, "0123456789abcdef"), "app/main.py", "secret: ", "", True),
            (
                "".join(map(str.title, rng.sample(WORDS, 4))),
                "app/main.py",
                'token = "',
                '"',
                False,
            ),
            (key(rng, "0123456789abcdef"), "app/main.py", "commit: ", "", False),
            (key(rng), "tests/test_main.py", 'token = "', '"', False),
            (key(rng), "app/main.py", 'token = "', '" # dummy', False),
        )
    ]


@pytest.fixture(scope="module")
def model(frame) -> SecretModel:
    edge_cases = [
        (None, None, None, None, False),
        ("unlabelled", None, None, None, None),
    ]
    return fit_secret_model(
        frame(FINDINGS_SCHEMA, generate_findings(1, 150) + edge_cases),
        WORDS,
        TrainingConfig(max_findings=700),
    )


def test_classifies_held_out_findings_by_text_context_and_path(frame, model):
    scored_rows = score_findings(
        frame(FINDINGS_SCHEMA, generate_findings(2, 100)), model
    ).collect()
    assert sum(
        (row.score >= 0.5) == row.is_secret for row in scored_rows
    ) >= 0.98 * len(scored_rows)


def test_bounded_sample_respects_limit_and_is_independent_of_partitioning(spark):
    samples = [
        rows(bounded_sample(spark.range(0, 5000, 1, num_partitions), 100, ["id"]))
        for num_partitions in (1, 7)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 100
    assert bounded_sample(spark.range(60), 100, ["id"]).count() == 60


def test_compiled_forest_matches_mllib_probabilities(spark):
    train_df = spark.range(0, 400, 1, 2).selectExpr(
        "sin(id) AS x", "cos(3 * id) AS y", "double(x * y > 0.1) AS label"
    )
    features_df = VectorAssembler(inputCols=["x", "y"], outputCol="features").transform(
        train_df
    )
    mllib_model = RandomForestClassifier(
        numTrees=5, maxDepth=4, minInstancesPerNode=3, seed=1
    ).fit(features_df)
    vectors, compiled_probs = zip(
        *features_df.selectExpr(
            "features", fit_forest(train_df, ["x", "y"], 5, 4, 1)
        ).collect()
    )
    assert compiled_probs == pytest.approx(
        [mllib_model.predictProbability(vector)[1] for vector in vectors]
    )


@pytest.mark.parametrize(
    ("feature", "candidate", "value"),
    [
        ("dictionary_coverage", "xEventIndex99", 10 / 13),
        ("dictionary_coverage", "handlerequest", 1),
        ("digit_changes", "a1b22c", 4 / 6),
        ("case_changes", "aBCd", 2 / 4),
    ],
)
def test_features_have_expected_values(frame, feature, candidate, value):
    finding_df = frame(FINDINGS_SCHEMA, [(candidate, None, None, None, None)])
    assert score_findings(
        finding_df, SecretModel(WORDS, feature)
    ).first().score == pytest.approx(value)


def test_finds_candidates_and_offsets_in_edge_case_rows(documents):
    rng = random.Random(3)
    texts = [
        *EDGE_CASE_TEXTS,
        f"😀é pw='hunter2!x' {key(rng)}\n{key(rng)}== https://x.example/a éabcdefghijklmnopq",
    ]
    texts += [
        f"{generate_prose(1, 100_000)} {key(rng)}",
        " ".join(key(rng) for _ in range(3000)),
    ]
    data = [*enumerate(texts), *[(None, key(rng))] * 2]
    candidates_df = find_candidates(documents(data).withColumnRenamed("source", "path"))
    assert rows(candidates_df, "doc_id", "start", "candidate") == sort_rows(
        (doc_id, match.start(), match[0])
        for doc_id, text in data
        for match in regex.finditer(CANDIDATE_PATTERN, text or "")
    )
    assert ("😀é pw='", "hunter2!x", "' ") in rows(
        candidates_df, "before", "candidate", "after"
    )


def test_scan_flags_and_hashes_secret_without_python_udf_or_shuffle(documents, model):
    secret = key(random.Random(4))
    text = f'token = "{secret}"\n{generate_prose(1, 30)}\ntoken = "DefaultEventHandlerFactory"'
    docs_df = documents(
        [(1, text, "app/main.py"), (2, None), (3, "a" * 50_000)]
    ).withColumnRenamed("source", "path")
    findings_df = scan_secrets(docs_df, model)
    assert rows(findings_df, "doc_id", "is_secret") == [
        (1, False),
        (1, True),
        (3, False),
    ]
    assert rows(findings_df.where("is_secret"))[0][1:4] == (
        9,
        len(secret),
        sha256(secret.encode()).hexdigest(),
    )
    assert not re.search("Python|Pandas|Arrow|UDF|Exchange", physical_plan(findings_df))
    assert rows(scan_secrets(docs_df.limit(0), model)) == []


@pytest.mark.parametrize(("label", "score"), [(None, 1), (True, 1), (False, 0)])
def test_score_is_constant_when_training_data_lacks_a_class(frame, label, score):
    train_df = frame(
        FINDINGS_SCHEMA, [(*finding[:4], label) for finding in generate_findings(5, 2)]
    )
    assert set(
        rows(
            score_findings(
                train_df, fit_secret_model(train_df, (), TrainingConfig(trees=2))
            ),
            "score",
        )
    ) == {(score,)}


def test_dictionary_contains_most_frequent_plain_words(documents):
    docs_df = documents(
        enumerate(
            ["The cat, the dog; THE end.", "dog x1y to été extraordinary bee", None]
        )
    )
    assert build_corpus_dictionary(docs_df, 3) == ("the", "dog", "bee")
    assert build_corpus_dictionary(documents([])) == ()
