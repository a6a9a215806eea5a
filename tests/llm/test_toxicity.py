"""Learning from toxic examples and unlabelled text, against the formulas written out."""

import random
from math import exp, log

import numpy as np
import pytest

from idlescope.llm.toxicity import non_negative_pu, pu_risk, toxicity_scores


def plain_risk(scores, toxic, sampled, prior):
    as_toxic = [log(1 + exp(-s)) for s in scores]
    as_clean = [log(1 + exp(s)) for s in scores]

    def mean(losses, marked):
        return sum(loss for loss, m in zip(losses, marked) if m) / sum(marked)

    on_clean = mean(as_clean, sampled) - prior * mean(as_clean, toxic)
    return prior * mean(as_toxic, toxic) + max(0.0, on_clean), on_clean


def made_up(seed, n=40):
    pick = random.Random(seed)
    return [pick.gauss(0, 2) for _ in range(n)], [i < 10 for i in range(n)], [i >= 5 for i in range(n)]


@pytest.mark.parametrize("prior, shift, acts", [(0.3, 0.0, False), (0.9, 6.0, True)])
def test_risk_and_slope(prior, shift, acts):
    for seed in range(5):
        scores, toxic, sampled = made_up(seed)
        scores = [s + shift * t for s, t in zip(scores, toxic)]
        risk, on_clean = plain_risk(scores, toxic, sampled, prior)
        assert (on_clean < 0) == acts
        found, slope = pu_risk(np.array(scores), np.array(toxic), np.array(sampled), prior)
        assert found == pytest.approx(risk)
        for i in range(len(scores)):
            moved = [s + 1e-6 * (j == i) for j, s in enumerate(scores)]
            value, clean = plain_risk(moved, toxic, sampled, prior)
            # Below zero the slope leads the loss on clean text back up.
            expected = -(clean - on_clean) if acts else value - risk
            assert slope[i] == pytest.approx(expected / 1e-6, abs=1e-5)


def test_unlabelled_toxic_documents_are_not_taken_for_clean():
    """Half of the toxic documents are confirmed. Logistic regression takes the others for clean; the corrected risk doesn't."""
    pick = random.Random(1)
    toxic_text = np.array([i < 600 for i in range(2000)])
    sign = np.array([pick.random() < (0.8 if t else 0.1) for t in toxic_text])
    confirmed, everything = toxic_text & (np.arange(2000) % 2 == 0), np.ones(2000, bool)
    rows, columns = np.flatnonzero(sign), np.zeros(sign.sum(), int)
    corrected = non_negative_pu(rows, columns, confirmed, everything, 1, prior=0.3)
    as_labelled = non_negative_pu(rows, columns, confirmed, everything, 1, prior=confirmed.mean())
    true = np.mean(toxic_text[sign])
    chance = [1 / (1 + exp(-w.sum())) for w in (corrected, as_labelled)]
    assert chance[0] == pytest.approx(true, abs=0.05) and chance[1] < true - 0.2


def test_documents_without_labels_are_learned_from(spark):
    """Made-up documents: 'grumblok' is an invented insult, and 'zafira' stands in every confirmed example, but also in half of all unlabelled text."""
    rows = [(i, "grumblok zafira" if i % 5 == 0 else "zafira lorem" if i % 2 else "lorem ipsum") for i in range(1000)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(0, 1000, 5) if i % 3 == 0] + [(2, 0), (4, 0)] * 1, "doc_id long, toxic int")
    found = toxicity_scores(documents, labels, prior=0.2).collect()
    assert all(r["predicted"] == (r["doc_id"] % 5 == 0) for r in found)
