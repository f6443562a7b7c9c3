"""Brute-force reference implementations of the features and models, which rescan all prior rows for each row."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from datetime import timedelta
from statistics import fmean

import numpy as np

from tests.rows import ACCOUNTS, CITIES

HOUR, DAY = timedelta(hours=1), timedelta(days=1)
_CITY_COORDS = {city["location"]: (city["lat"], city["lon"]) for city in CITIES}
_HOME_COORDS = {
    account["account_id"]: (account["home_lat"], account["home_lon"])
    for account in ACCOUNTS
}


def offline_features(rows: Sequence[Mapping]) -> list[dict]:
    """Compute features for stored transactions in event-time order."""
    sorted_rows = sorted(
        rows, key=lambda row: (row["timestamp"], row["transaction_id"])
    )
    results = []
    for row, prior_rows in _pair_with_prior_rows(sorted_rows):
        ages = [row["timestamp"] - prior["timestamp"] for prior in prior_rows]
        prev_coords = (
            _CITY_COORDS.get(prior_rows[-1]["location"]) if prior_rows else None
        )
        coords = _CITY_COORDS.get(row["location"])
        results.append(
            _common_features(row, prior_rows)
            | {
                "time_since_last_txn_sec": ages[-1].total_seconds() if ages else -1.0,
                "txn_count_last_1h": 1.0 + sum(age < HOUR for age in ages),
                "txn_count_last_24h": 1.0 + sum(age < DAY for age in ages),
                "geo_distance_from_last_txn_km": (
                    _great_circle_km(prev_coords, coords, None) if prev_coords else -1.0
                ),
                "home_distance_km": _great_circle_km(
                    _HOME_COORDS.get(row["account_id"]), coords, None
                ),
            }
        )
    return results


def online_features(rows: Sequence[Mapping]) -> list[dict]:
    """Compute features for transactions in the given arrival order."""
    results = []
    for row, prior_rows in _pair_with_prior_rows(rows):
        geocoded_rows = [
            prior for prior in reversed(prior_rows) if prior["location"] in _CITY_COORDS
        ]
        latest = max(geocoded_rows, key=lambda prior: prior["timestamp"], default=None)
        is_late = latest is not None and row["timestamp"] < latest["timestamp"]
        follows_latest = latest is not None and not is_late
        ages = [
            row["timestamp"] - prior["timestamp"]
            for index, prior in enumerate(prior_rows)
            if not any(
                later["transaction_id"] == prior["transaction_id"]
                or later["timestamp"] - prior["timestamp"] >= DAY
                for later in prior_rows[index + 1 :]
            )
        ]
        coords = _CITY_COORDS.get(row["location"])
        results.append(
            _common_features(row, prior_rows)
            | {
                "is_late": is_late,
                "time_since_last_txn_sec": (
                    (row["timestamp"] - latest["timestamp"]).total_seconds()
                    if follows_latest
                    else -1.0
                ),
                "txn_count_last_1h": 1.0
                + sum(timedelta() <= age <= HOUR for age in ages),
                "txn_count_last_24h": 1.0
                + sum(timedelta() <= age <= DAY for age in ages),
                "geo_distance_from_last_txn_km": (
                    _great_circle_km(_CITY_COORDS[latest["location"]], coords, -1.0)
                    if follows_latest
                    else -1.0
                ),
                "home_distance_km": _great_circle_km(
                    _HOME_COORDS.get(row["account_id"]), coords, -1.0
                ),
            }
        )
    return results


def lstm_score(model_version: Mapping, window: Sequence[Sequence[float]]) -> float:
    """Score one window with a stored LSTM."""
    weights = np.array(model_version["gate_weights"])
    hidden = cell = np.zeros(len(model_version["coef"]))
    for step in window:
        preactivations = (weights @ np.array([*step, *hidden, 1])).reshape(4, -1)
        gates = 1 / (1 + np.exp(-preactivations))
        cell = gates[1] * cell + gates[0] * np.tanh(preactivations[2])
        hidden = gates[3] * np.tanh(cell)
    return 1 / (
        1 + math.exp(-model_version["intercept"] - hidden @ model_version["coef"])
    )


def average_precision(labels: Sequence[int], scores: Sequence[float]) -> float:
    """Return the mean precision, using each fraud row's score as a threshold."""
    labels, scores = np.array(labels), np.array(scores)
    return fmean(
        [labels[scores >= score].mean() for score in scores[labels == 1]] or [0]
    )


def wasserstein(baseline: Sequence[float], current: Sequence[float]) -> float:
    """Compute the Wasserstein distance by repeating both sorted samples to equal length and comparing them by rank."""
    return float(
        np.abs(
            np.repeat(sorted(baseline), len(current))
            - np.repeat(sorted(current), len(baseline))
        ).mean()
    )


def is_approx_quantile(value: float, values: Sequence[float], quantile: float) -> bool:
    """Return whether ``value`` occurs at a rank within ``len(values) / 1000 + 1`` of the quantile's rank."""
    ranks = [
        rank
        for rank, other in enumerate(sorted(values), start=1)
        if math.isclose(other, value)
    ]
    return any(
        abs(rank - quantile * len(values)) <= len(values) / 1000 + 1 for rank in ranks
    )


def _pair_with_prior_rows(
    rows: Sequence[Mapping],
) -> list[tuple[Mapping, list[Mapping]]]:
    return [
        (
            row,
            [
                prior
                for prior in rows[:index]
                if prior["account_id"] == row["account_id"]
            ],
        )
        for index, row in enumerate(rows)
    ]


def _common_features(row: Mapping, prior_rows: Sequence[Mapping]) -> dict:
    avg_amount = fmean(prior["amount"] for prior in prior_rows[-5:] or [row])
    devices, categories = (
        {prior[column] for prior in prior_rows}
        for column in ("device_id", "merchant_category")
    )
    return {
        **row,
        "hour_of_day": row["timestamp"].hour,
        "day_of_week": row["timestamp"].weekday(),
        "is_weekend": int(row["timestamp"].weekday() > 4),
        "avg_amount_last_5_txns": avg_amount,
        "amount_to_avg_ratio": row["amount"] / avg_amount if avg_amount else 1.0,
        "is_new_device": int(row["device_id"] not in devices),
        "is_new_merchant_category": int(row["merchant_category"] not in categories),
        "cumulative_distinct_devices": len(devices | {row["device_id"]}),
        "cumulative_distinct_merchant_categories": len(
            categories | {row["merchant_category"]}
        ),
        "account_txn_seq_num": len(prior_rows) + 1,
    }


def _great_circle_km(
    start: tuple | None, end: tuple | None, default: float | None
) -> float | None:
    """Compute the great-circle distance between two points from their chord length."""
    if start is None or end is None or None in start:
        return default
    points = [
        (math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat))
        for lat, lon in np.radians([start, end])
    ]
    return 2 * 6371 * math.asin(math.dist(*points) / 2)
