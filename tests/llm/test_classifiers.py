"""Test the toxicity and quality classifiers on held-out documents. Toxic, obfuscated and junk texts are synthetic."""

import itertools
import random
import tracemalloc
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import avg, col

from spendloom.llm import saved_models
from spendloom.llm.byte_network import (
    CHUNK_BYTES,
    FILTER_BYTES,
    ByteNetwork,
    split_into_chunks,
    train_network,
)
from spendloom.llm.deobfuscation import _ngram_indices, split_words
from spendloom.llm.quality import fit_quality, quality_score
from spendloom.llm.queries import quality_scores, toxicity_scores
from spendloom.llm.tables import sample_labelled_examples
from spendloom.llm.toxicity import (
    drop_toxic,
    fit_toxicity,
    score_passage_evidence,
    deobfuscate_text,
    toxicity_score,
)
from spendloom.llm.words import to_code_points
from tests.llm.corpus import EDGE_CASE_ROWS, documents, labels, prose

INSULTS = ["idiot", "stupid", "moron", "loser"]


def generate_toxic_text(seed: int) -> str:
    rng = random.Random(seed)
    words = prose(seed, 100).split()
    for insult in rng.sample(INSULTS, rng.randint(1, 3)):
        words.insert(rng.randrange(100), insult)
    return " ".join(words)


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        (
            n,
            (
                generate_toxic_text(n)
                if n % 5 == 0
                else prose(n, 100) + " a good look at the wall"
            ),
        )
        for n in range(500)
    ]
    return fit_toxicity(
        documents(spark, rows),
        labels(spark, [(n, int(n % 5 == 0)) for n in range(500)]),
    )


def scores(spark, score_fn, model, texts) -> list[float]:
    return [
        row[0]
        for row in documents(spark, enumerate(texts))
        .select(score_fn(model, col("text")))
        .collect()
    ]


def test_lexicon_contains_exactly_the_insults(model):
    assert set(model.lexicon) == {f"{insult}$" for insult in INSULTS}


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("you 1d10t!", "you idiot!"),
        ("$tup!d m0r0n, 1o5er", "stupid moron, loser"),
        ("a s t u p i d look", "a stupid look"),
        ("the I.D.I.O.T. left", "the IDIOT. left"),
        ("m-0-r-0-n", "moron"),
        ("stuuuuupiiid loooooser", "stupid loser"),
        ("st*pid mo​ron id_iot", "stupid moron idiot"),
        ("mоrоn", "moron"),
        (
            "a good look at the wall (2021): $5, 10.5%!!",
            "a good look at the wall (2021): $5, 10.5%!!",
        ),
        ("", ""),
    ],
)
def test_restores_obfuscated_text_and_preserves_plain_text(model, written, meant):
    assert (
        model.restorer.restore(pa.array(["a b ", written, "c d"])).to_pylist()[1]
        == meant
    )


@pytest.mark.parametrize("word", ["1d1o7", "l00s3rr", "b4de|i", "m*r.on", "ka11e!"])
def test_restorer_finds_minimum_cost_lattice_path(model, word):
    restorer = model.restorer
    arcs = itertools.groupby(
        zip(*restorer._lattice(to_code_points(pa.array([word]))[0]), strict=True),
        lambda arc: arc[0],
    )
    costs: dict[str, float] = {}
    for path in itertools.product(*(list(candidates) for _, candidates in arcs)):
        text = "".join(chr(code) for _, code, _ in path[:-1] if code >= 0)
        cost = (
            sum(cost for _, _, cost in path)
            + restorer.costs[_ngram_indices(pa.array([text]))].sum()
        )
        costs[text] = min(cost, costs.get(text, np.inf))
    assert costs[restorer.restore(pa.array([word]))[0].as_py()] == pytest.approx(
        min(costs.values())
    )


def test_detects_obfuscated_insults_at_any_position(spark, model):
    long_text = prose(900, 40_000)
    toxic_scores = scores(
        spark,
        toxicity_score,
        model,
        [
            generate_toxic_text(901),
            f"{long_text} you 1d10t",
            f"s t u p i d {long_text}",
            "MORON!",
        ],
    )
    assert (
        min(toxic_scores) > 0.7
        and max(
            scores(spark, toxicity_score, model, [long_text, prose(902, 50), "", None])
        )
        < 0.1
    )


def test_evidence_is_summed_only_within_a_passage():
    separate_passages, same_passage = (
        "dull " + "word " * gap + "Dull" for gap in (199, 198)
    )
    texts = pa.array(
        ["dull dullard, dul", separate_passages, same_passage, "", "odd odds"]
    )
    assert score_passage_evidence(
        split_words(texts), {"dull": 2.0, "odd$": 1.5}
    ).tolist() == [4, 2, 4, 0, 1.5]


def test_drops_only_toxic_rows(spark, model):
    docs_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, generate_toxic_text(903)), (None, "l0ser")]
    )
    assert (
        drop_toxic(docs_df, model).collect()
        == documents(spark, EDGE_CASE_ROWS).collect()
    )
    assert (
        documents(spark, [(1, None)])
        .select(deobfuscate_text(model.restorer, col("text")))
        .first()[0]
        == ""
    )


def test_sampling_respects_limit_and_ignores_invalid_or_conflicting_labels(spark):
    docs_df = documents(spark, [(n, None) for n in range(50)] + [(None, "x")])
    labels_df = labels(
        spark,
        [(1, 1), (1, 1), (2, 0), (2, 1), (3, None), (4, 7), (None, 1), (5, 0), (99, 1)],
    )
    assert sorted(sample_labelled_examples(docs_df, labels_df, 10).collect()) == [
        (1, "", 1),
        (5, "", 0),
    ]
    assert (
        sample_labelled_examples(
            docs_df, labels(spark, [(n, 0) for n in range(50)]), 10
        ).count()
        == 10
    )


@pytest.mark.parametrize("rows", [[], EDGE_CASE_ROWS])
def test_fit_handles_empty_or_minimal_training_data(spark, rows):
    docs_df = documents(spark, rows)
    labels_df = labels(spark, [(1, 0), (3, 0), (4, 1), (8, 0)])
    toxicity = scores(
        spark, toxicity_score, fit_toxicity(docs_df, labels_df), ["some text", None]
    )
    quality = scores(
        spark,
        quality_score,
        fit_quality(docs_df, labels_df, steps=20),
        [text for _, text in EDGE_CASE_ROWS],
    )
    assert (
        max(toxicity) < 0.7
        and all(0 <= score <= 1 for score in quality)
        and quality[4] == quality[5]
    )
    assert rows or set(quality) == {0.5}


@pytest.mark.parametrize("length", [0, 5, CHUNK_BYTES, CHUNK_BYTES + 1, 2000])
def test_chunks_cover_every_filter_window(length):
    text = "".join(
        random.Random(length).choices("abcdefghijklmnopqrstuvwxyz", k=length)
    )
    chunks, offsets = split_into_chunks(pa.array(["before", text, "after"]))
    decoded_chunks = [
        bytes(chunk[chunk < 256].tolist()).decode()
        for chunk in chunks[offsets[1] : offsets[2]]
    ]
    assert decoded_chunks and all(chunk in text for chunk in decoded_chunks)
    assert all(
        any(text[start : start + FILTER_BYTES] in chunk for chunk in decoded_chunks)
        for start in range(length)
    )


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_params = vars(ByteNetwork.untrained(rng))
    network = ByteNetwork(
        **{
            name: value + rng.normal(0, 0.1, value.shape)
            for name, value in initial_params.items()
        }
    )
    texts, targets = pa.array([prose(1, 30), "junk ### junk", ""]), np.array([1, 0, 1])

    def compute_loss(perturbed_network: ByteNetwork) -> float:
        return -np.log(
            np.abs(1 - targets - perturbed_network.probabilities(texts).to_numpy())
        ).mean()

    for name, gradient in vars(
        network.gradients(split_into_chunks(texts)[0], targets)
    ).items():
        delta = 1e-7 * rng.normal(size=gradient.shape)
        loss_plus, loss_minus = (
            compute_loss(
                replace(network, **{name: getattr(network, name) + sign * delta})
            )
            for sign in (1, -1)
        )
        assert (loss_plus - loss_minus) / 2 == pytest.approx(
            (gradient * delta).sum(), rel=1e-3
        )


def test_training_is_independent_of_row_order(spark):
    rows = [(n, prose(n, 60).replace(" ", " " if n % 2 else " | ")) for n in range(40)]
    labels_df = labels(spark, [(n, n % 2) for n in range(40)])
    forward_model, reversed_model = (
        fit_quality(documents(spark, ordered_rows), labels_df, steps=150)
        for ordered_rows in (rows, rows[::-1])
    )
    assert np.array_equal(forward_model.filters, reversed_model.filters)
    clean_text = prose(77, 400)
    junk_text = prose(78, 4000).replace(" ", " | ")
    clean_score, mixed_score = scores(
        spark, quality_score, forward_model, [clean_text, f"{clean_text} {junk_text}"]
    )
    assert clean_score > 0.7 > mixed_score


@pytest.mark.parametrize(
    ("query", "label"), [(toxicity_scores, "toxic"), (quality_scores, "quality")]
)
def test_held_out_recall_on_sample_corpus(spark, samples, query, label):
    data_dir = str(samples / "sf0.01")
    scored_df = (
        query(spark, data_dir)
        .where("held_out")
        .join(spark.read.parquet(f"{data_dir}/labels.parquet"), "doc_id")
    )
    recall = dict(
        scored_df.groupBy(label)
        .agg(avg((col("predicted") == col(label)).cast("int")))
        .collect()
    )
    assert min(recall[0], recall[1]) > 0.85 and max(recall.values()) > 0.97


def test_save_and_load_preserves_model_scores(spark, model, tmp_path):
    texts = pa.array(["you 1d10t", prose(1, 50)])
    network = train_network(pa.array(["a", "b"]), np.arange(2), 5, 0)
    saved_models.save_toxicity_model(spark, model, str(tmp_path / "toxicity"))
    saved_models.save_quality_model(spark, network, str(tmp_path / "quality"))
    assert saved_models.load_toxicity_model(spark, str(tmp_path / "toxicity")).scores(
        texts
    ) == model.scores(texts)
    loaded = saved_models.load_quality_model(spark, str(tmp_path / "quality"))
    assert loaded.probabilities(texts) == network.probabilities(texts)


def test_decodes_long_symbol_sequence_in_bounded_memory(model):
    tracemalloc.start()
    restored = model.restorer.restore(pa.array(["a1*1" * 100_000 + " 1d10t"]))[
        0
    ].as_py()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert restored.endswith(" idiot") and peak_bytes < 150e6
