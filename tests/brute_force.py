"""Brute-force reference implementations of the scoring rules and the classifier's objective."""

import re
from itertools import combinations

import numpy as np

from billsift.functions.names import STOP_WORDS
from billsift.settings import DEFAULT_MATCH_SETTINGS


def similarity_ratio(a, b):
    if not a or not b:
        return 0.0
    lcs = [[0] * (len(b) + 1) for _ in range(len(a) + 1)]
    for i, left in enumerate(a):
        for j, right in enumerate(b):
            lcs[i + 1][j + 1] = (
                lcs[i][j] + 1 if left == right else max(lcs[i][j + 1], lcs[i + 1][j])
            )
    return 2 * lcs[-1][-1] / (len(a) + len(b))


def tokenize_name(name):
    return set(re.findall("[a-z0-9]+", (name or "").lower())) - set(STOP_WORDS)


def name_similarity(name_a, name_b):
    a = tokenize_name(name_a)
    b = tokenize_name(name_b)
    if not a or not b:
        return 0.0
    texts = [" ".join(sorted(a & b) + sorted(diff)) for diff in ((), a - b, b - a)]
    return max(similarity_ratio(*pair) for pair in combinations(texts, 2))


def scores(a, b, settings=DEFAULT_MATCH_SETTINGS):
    """Return the four similarity scores and the confidence for two invoice dicts, rounded to four decimals."""
    dates = a["invoice_date"], b["invoice_date"]
    id_sim = similarity_ratio(a["invoice_id"], b["invoice_id"])
    name_sim = name_similarity(a["party_name"], b["party_name"])
    amount_sim = float(a["invoice_amount"] == b["invoice_amount"])
    date_sim = (
        0.0
        if None in dates
        else max(1 - abs((dates[0] - dates[1]).days) / settings.decay_days, 0.0)
    )
    w = settings.weights
    confidence = (
        w.id_sim * id_sim
        + w.name_sim * name_sim
        + w.amount_sim * amount_sim
        + w.date_sim * date_sim
    )
    return tuple(
        round(score, 4)
        for score in (id_sim, name_sim, amount_sim, date_sim, confidence)
    )


def flagged(invoices, settings=DEFAULT_MATCH_SETTINGS):
    """Compare all pairs in each block and return those meeting the threshold as sorted rows of two ids, five scores."""
    rows = []
    for a, b in combinations(
        sorted(invoices, key=lambda invoice: invoice["record_id"]), 2
    ):
        if all(a[column] == b[column] for column in settings.block_on):
            rows.append((a["record_id"], b["record_id"], *scores(a, b, settings)))
    return [row for row in rows if row[-1] >= settings.threshold]


def components(edges):
    """Map each node to the smallest node in its connected component."""
    groups = {}
    for a, b in edges:
        merged = groups.get(a, {a}) | groups.get(b, {b})
        groups.update(dict.fromkeys(merged, merged))
    return {node: min(group) for node, group in groups.items()}


def fit_logistic_regression(features, labels):
    """Return the four weights and intercept that minimise class-balanced log loss plus the L2 penalty 0.5 * ||w||^2."""
    design = np.column_stack([features, np.ones(len(labels))])
    labels = np.asarray(labels)
    class_weight = len(labels) / (2 * np.bincount(labels)[labels])
    penalty = np.diag([1.0, 1.0, 1.0, 1.0, 0.0])
    coefficients = np.zeros(5)
    for _ in range(60):
        probs = probabilities(coefficients, features)
        gradient = design.T @ (class_weight * (probs - labels)) + penalty @ coefficients
        hessian = (
            design.T @ (design * (class_weight * probs * (1 - probs))[:, None])
            + penalty
        )
        coefficients -= np.linalg.solve(hessian, gradient)
    assert np.abs(gradient).max() < 1e-6
    return coefficients


def probabilities(coefficients, features):
    return 1 / (
        1 + np.exp(-(np.asarray(features) @ coefficients[:4] + coefficients[4]))
    )
