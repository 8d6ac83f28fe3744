"""Synthetic input tables dominated by edge cases.

Keys are skewed: one account makes half of the transactions, and one transaction gets a third of the
actions. Timestamps fall on or near window boundaries, values tie, and nullable fields are often null.
"""

import random

from tests import builders
from tillwatch.functions.clock import DAY, HOUR

CUSTOMER_IDS = ("fleet",) * 8 + (
    "1",
    "2",
    "10",
    "1 ",
    "",
    "Ärne",
    "no record",
    "blank record",
)
DAY_OFFSETS = (-8000, 0, 0, 1, 1, 2, 7, 8, 29, 30, 31, 32, 75)
SECOND_OFFSETS = (
    0,
    0,
    0.25,
    1,
    300,
    301,
    601,
    HOUR,
    HOUR + 1,
    9 * HOUR,
    22 * HOUR,
    DAY - 1,
    DAY - 0.5,
)
AMOUNTS = (
    0.1,
    0.2,
    0.7,
    0.005,
    1.005,
    10.17,
    99.0,
    250.0,
    500.0,
    500.01,
    650.0,
    1000.0,
    4321.999,
)
CITIES = ("Alder", "Alder", "Alder", "alder", "Birch", "Birch\t", "Çedar", "", None)
COORDINATES = (
    (10.0, 20.0),
    (10.0, 20.0),
    (10.02, 20.01),
    (10.04, 19.99),
    (-0.001, -0.001),
    (0.001, 0.0),
    (12.0, 20.0),
    (-17.0, 179.999),
    (-17.0, -179.999),
    (90.0, 180.0),
    (0.0, 0.0),
    (999.0, 20.0),
    (10.0, None),
    (None, None),
)
PROBABILITIES = (None, 0.0, 0.2, 0.35, 0.5, 0.5, 0.51, 0.7, 0.9, 1.0)
TRIAGE_STATUSES = (
    "new",
    "under_review",
    "resolved",
    "resolved",
    "escalated",
    "Resolved",
    " new",
    "",
    None,
)
MALFORMED_PAYLOADS = (
    None,
    b"",
    b"null",
    b"[]",
    b"{}",
    b'{"transaction_id": "t1", "amo',
    b"\xff\xfe",
)


def generate_transactions(rng: random.Random, prefix: str, count: int) -> list[dict]:
    """Generate random transactions with unique IDs."""
    return [
        builders.make_transaction(
            f"{prefix}{i}",
            rng.choice(DAY_OFFSETS) * DAY + rng.choice(SECOND_OFFSETS),
            rng.choice(AMOUNTS),
            customer_id=rng.choice(CUSTOMER_IDS),
            merchant_category=rng.choice(("Fuel", "Fuel", "fuel", " Café ", "", None)),
            device_type=rng.choice(("Tablet", "tablet", "Web", None)),
            transaction_city=rng.choice(CITIES),
            **dict(zip(("latitude", "longitude"), rng.choice(COORDINATES))),
        )
        for i in range(count)
    ]


def generate_message_log(rng: random.Random, count: int) -> list[dict]:
    """Generate shuffled messages with corrections, retries, redeliveries and malformed payloads."""
    originals = generate_transactions(rng, "t", count)
    corrections = generate_transactions(rng, " t", count // 3)
    blank_id_txns = [
        payload | {"transaction_id": " "}
        for payload in generate_transactions(rng, "", count // 10)
    ]
    overrides = (
        {"transaction_id": None},
        {"customer_id": None},
        {"customer_id": 10},
        {"timestamp": "2024-02-30 10:00:00"},
        {"timestamp": "2024-03-05T01:00:00+05:30"},
        {"timestamp": "2024-03-05"},
        {"amount": "12.50"},
        {"amount": 0},
        {"latitude": "north"},
        {"terminal": {"kind": "chip"}, "Amount": [1], "retry": True},
    )
    edge_case_txns = [rng.choice(originals) | override for override in overrides]
    payloads = [
        *originals,
        *corrections,
        *blank_id_txns,
        *edge_case_txns,
        *originals[: count // 10],
        *MALFORMED_PAYLOADS,
    ]
    messages = [
        builders.make_message(
            message_id,
            payload,
            rng.choice((1, 1, 2, 31, 76)) * DAY + rng.choice(SECOND_OFFSETS),
        )
        for message_id, payload in enumerate(payloads)
    ]
    messages += rng.choices(messages, k=count // 5)
    return rng.sample(messages, len(messages))


def generate_cardholders() -> list[dict]:
    """Generate cardholders with values on both sides of every threshold."""
    home_location = {"customer_home_city": "Alder", "home_lat": 10.0, "home_lon": 20.0}
    return [
        builders.make_cardholder(
            "fleet", customer_age=25, customer_monthly_limit=20_000, **home_location
        ),
        builders.make_cardholder(
            "1",
            customer_age=24,
            customer_monthly_limit=500,
            risk_score=8,
            **home_location,
        ),
        builders.make_cardholder(
            "2", customer_age=65, customer_home_city="Birch", home_lat=0.0
        ),
        builders.make_cardholder(
            "10", customer_age=66, customer_monthly_limit=0, risk_score=None
        ),
        builders.make_cardholder(
            "", customer_age=61, customer_monthly_limit=2500, risk_score=10
        ),
        builders.make_cardholder(
            "Ärne", customer_monthly_limit=5000, customer_home_city="ALDER"
        ),
        builders.make_cardholder("never pays", risk_score=1),
        {"customer_id": "blank record"},
    ]


def generate_model_tables() -> dict[str, list[dict]]:
    """Generate three usable models (two with the same publish time) and a newer, unusable one."""
    features = ["customer_txn_count_24h", "amount", "time_diff_from_last_txn"]
    versions = [
        builders.make_model_version(9, "forest", ["customer_age"], published=0),
        builders.make_model_version(2, "boosted", features, published=DAY),
        builders.make_model_version(3, "boosted", reversed(features), published=DAY),
        builders.make_model_version(
            4, "forest", ["customer_total_amount_1month"], published=2 * DAY
        ),
    ]
    trees = [
        builders.make_decision_stump(9, 1, "customer_age", 24, 0.5, 0.25),
        builders.make_decision_stump(2, 1, "amount", 99, -1, 1),
        builders.make_decision_stump(3, 3, "time_diff_from_last_txn", 0, 0.5, -0.25),
        builders.make_decision_stump(3, 1, "amount", 500, -1, 0.5),
        builders.make_decision_stump(3, 2, "customer_txn_count_24h", 3, -0.25, 0.5),
        builders.make_decision_stump(4, 1, "customer_total_amount_1month", 2000, 0, 1),
    ]
    return {"model_versions": versions, "model_trees": trees}


def generate_input_tables(seed: int = 1) -> dict[str, list[dict]]:
    """Generate rows for every input table, keyed by table name."""
    rng = random.Random(seed)
    labelled_txns = [
        builders.make_labelled_transaction(row, rng.choice((0, 0, 0, 1, None)))
        | {"txn_lat": row["latitude"], "txn_lon": row["longitude"]}
        | rng.choice(({},) * 9 + ({"amount": None}, {"amount": 0.0}, {"amount": -1.0}))
        for row in generate_transactions(rng, "h", 300)
    ]
    scores = [
        {
            "transaction_id": f"h{i}",
            "model_name": name,
            "fraud_probability": probability,
        }
        for i in range(10, 310)
        for name, probability in (
            ("tied", rng.choice(PROBABILITIES)),
            ("smooth", rng.random()),
        )
    ]
    non_fraud_txn = next(row for row in labelled_txns if row["is_fraud"] == 0)
    scores.append(
        non_fraud_txn | {"model_name": "met no fraud", "fraud_probability": 0.6}
    )
    served_txns = [
        row
        | {"fraud_probability": rng.choice(PROBABILITIES)}
        | {"threshold_used": rng.choice((0.5, 0.5, 0.7, 0.1, None))}
        for row in generate_transactions(rng, "s", 300)
    ]
    actions = [
        builders.make_triage_action(
            action_id,
            rng.choice(("s1", f"s{rng.randrange(320)}", f"t{rng.randrange(100)}")),
            rng.choice(TRIAGE_STATUSES),
            rng.choice(DAY_OFFSETS[1:]) * DAY + rng.choice(SECOND_OFFSETS),
        )
        | {"analyst_id": rng.choice((1, 1, 2, None))}
        for action_id in range(600)
    ]
    outcomes = [
        builders.make_fraud_outcome(
            outcome_id,
            rng.choice(("s1", *[f"s{rng.randrange(320)}"] * 2)),
            rng.choice((0, 0, 1, None)),
            rng.choice(DAY_OFFSETS[1:]) * DAY + rng.choice(SECOND_OFFSETS),
        )
        for outcome_id in range(600)
    ]
    return generate_model_tables() | {
        "fraud_outcomes": outcomes + outcomes[:50],
        "txn_messages": generate_message_log(rng, 300),
        "cardholders": generate_cardholders(),
        "labelled_txns": labelled_txns,
        "backtest_scores": scores,
        "served_txns": served_txns,
        "triage_actions": actions + actions[:50],
        "cities": [
            {"city": "Alder", "city_lat": 10.0, "city_lon": 20.0, "is_high_risk": 1},
            {"city": "Birch", "city_lat": -17.0, "city_lon": 179.9, "is_high_risk": 0},
        ],
    }
