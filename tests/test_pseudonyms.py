"""Tests for pseudonym generation and lookup. Identifiers and secrets are synthetic."""

import hmac
from unittest.mock import Mock

import pytest
from pyspark.errors import SparkRuntimeException

from regvault.functions.keyed_hash import INNER_PAD, OUTER_PAD
from regvault.operators import pseudonyms
from regvault.operators.pseudonyms import generate_pseudonyms
from regvault.queries.pseudonyms import extend_pseudonyms
from regvault.schemas import TABLE_SCHEMAS
from tests.support.tables import (
    assert_same_rows,
    to_multiset,
    create_df,
    get_physical_plan,
    select,
)

IDENTIFIERS_SCHEMA = "id_type string, identifier string"
SECRETS = "id_type string, secret binary"
KEY_COLUMNS = ("id_type", "identifier")


def test_first_attempt_matches_hmac_sha256(spark):
    secrets = {"short": b"k", "block": bytes(range(64)), "long": bytes(range(200))}
    generated_df = generate_pseudonyms(
        create_df(spark, IDENTIFIERS_SCHEMA, [(id_type, "00å") for id_type in secrets]),
        create_df(spark, TABLE_SCHEMAS["pseudonyms"], []),
        create_df(spark, SECRETS, list(secrets.items())),
    )
    assert_same_rows(
        to_multiset(generated_df, "id_type", "pseudonym"),
        [
            (
                id_type,
                int.from_bytes(
                    hmac.digest(key, f"0:{id_type}:00å".encode(), "sha256")[:6]
                ),
            )
            for id_type, key in secrets.items()
        ],
    )


def test_physical_plans_do_not_leak_secret(spark, monkeypatch):
    monkeypatch.setattr(pseudonyms, "materialize", Mock(wraps=pseudonyms.materialize))
    secret = b"hush"
    generate_pseudonyms(
        create_df(spark, IDENTIFIERS_SCHEMA, [("T", "1")]),
        create_df(spark, TABLE_SCHEMAS["pseudonyms"], []),
        create_df(spark, SECRETS, [("T", secret)]),
    )
    plans = "".join(
        get_physical_plan(call.args[0])
        for call in pseudonyms.materialize.call_args_list
    )
    assert "sha2" in plans and secret.decode() not in plans
    for pad in (0, INNER_PAD, OUTER_PAD):
        assert bytes(byte ^ pad for byte in secret).hex() not in plans.lower()


def test_collision_resolution_is_independent_of_input_order(spark):
    existing_rows = [(f"old{number}", "T", number) for number in range(0, 512, 8)]
    new_identifiers = [("T", f"new{number}") for number in range(80)]

    def generate_mapping(identifiers: list, secret: bytes) -> dict:
        generated_df = generate_pseudonyms(
            create_df(spark, IDENTIFIERS_SCHEMA, identifiers),
            create_df(spark, TABLE_SCHEMAS["pseudonyms"], existing_rows * 2),
            create_df(spark, SECRETS, [("T", secret)]),
            bits=9,
        )
        return dict(to_multiset(generated_df, "identifier", "pseudonym").elements())

    mapping = generate_mapping(new_identifiers, b"one")
    assert len(mapping) == len(set(mapping.values())) == 80
    assert all(0 <= pseudonym < 512 and pseudonym % 8 for pseudonym in mapping.values())
    assert generate_mapping(new_identifiers[::-1], b"one") == mapping
    assert generate_mapping(new_identifiers, b"two") != mapping


@pytest.mark.parametrize("secrets", [[], [("T", b"")]])
def test_missing_or_empty_secret_raises(spark, secrets):
    with pytest.raises(SparkRuntimeException, match="no secret for id type T"):
        generate_pseudonyms(
            create_df(spark, IDENTIFIERS_SCHEMA, [("T", "1")]),
            create_df(spark, TABLE_SCHEMAS["pseudonyms"], []),
            create_df(spark, SECRETS, secrets),
        )
