"""Incrementally extend the pseudonym mapping as builds encounter new identifiers."""

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from regvault.operators.provider import (
    RESPONSES_SCHEMA,
    ProviderLimits,
    Provider,
    request_pseudonyms,
)
from regvault.operators.pseudonyms import (
    PSEUDONYM_BITS,
    draw_pseudonyms,
    get_hot_key_mappings,
)
from regvault.runtime.scratch import materialize
from regvault.schemas import IDENTIFIER_KEY
from regvault.sources.output import Output
from regvault.sources.tables import Tables
from regvault.sources.vault import Vault

_RESPONSES_TABLE = "provider_replies"


class ProviderError(RuntimeError):
    """Raised when a pseudonym provider fails repeatedly or returns an incomplete response."""


@dataclass(frozen=True)
class Issuer:
    """Looks up pseudonyms in a vault and issues missing ones. Lookup-only if `issue` is unset."""

    vault: Vault
    issue: Callable[[DataFrame], DataFrame] | None = None

    @classmethod
    def from_secrets(
        cls, output: Output, secrets: DataFrame, bits: int = PSEUDONYM_BITS
    ) -> "Issuer":
        """Create an issuer that derives pseudonyms from a keyed hash; see `generate_pseudonyms`."""
        vault = Vault(output)
        return cls(
            vault,
            lambda identifiers: draw_pseudonyms(
                identifiers, vault.possible_holders, secrets, bits
            ),
        )

    @classmethod
    def from_provider(
        cls,
        output: Output,
        provider: Provider,
        limits: ProviderLimits = ProviderLimits(),
    ) -> "Issuer":
        """Create an issuer backed by a pseudonym service; see `fetch_pseudonyms`."""
        return cls(
            Vault(output),
            lambda identifiers: fetch_pseudonyms(identifiers, provider, output, limits),
        )

    def mapping_for(self, identifiers: DataFrame, tables: Tables) -> DataFrame:
        """Return the vault's mapping after importing from `tables` and adding new `identifiers`.

        New mappings are committed atomically before they are used, so a build that is retried after
        a crash gets the same pseudonyms.
        """
        self.vault.take_over(tables)
        existing_mapping = self.vault.pairs()
        if not self.issue:
            return existing_mapping
        unmapped_ids = materialize(
            identifiers.join(existing_mapping, IDENTIFIER_KEY, "left_anti")
        )
        if unmapped_ids.isEmpty():
            return existing_mapping
        new_mappings = self.issue(unmapped_ids)
        attempt = self.vault.output.begin()
        self.vault.add(new_mappings, attempt)
        attempt.take_parts(_RESPONSES_TABLE, RESPONSES_SCHEMA, n_kept=0)
        attempt.commit()
        return self.vault.pairs()

    def lookup_for(
        self, identifiers: DataFrame, tables: Tables
    ) -> tuple[DataFrame, DataFrame]:
        """Return the full mapping and the hot-key mappings for `pseudonymize`.

        `identifiers` is the output of `get_distinct_identifiers`.
        """
        identifiers = materialize(identifiers)
        mapping = self.mapping_for(identifiers, tables)
        return mapping, get_hot_key_mappings(identifiers, mapping, self.vault.n_buckets)


def fetch_pseudonyms(
    identifiers: DataFrame,
    provider: Provider,
    output: Output,
    limits: ProviderLimits = ProviderLimits(),
) -> DataFrame:
    """Add the provider's `pseudonym` to a materialized DataFrame of distinct identifiers.

    Identifiers are requested in batches, and each batch's responses are checkpointed to a private
    table in `output`. After a `ProviderError` or a crash, the next call requests only identifiers
    that are still pending. Only a task lost mid-batch repeats its requests for that batch.
    """

    def read_responses() -> DataFrame:
        return (
            output.read(_RESPONSES_TABLE, RESPONSES_SCHEMA)
            .where("failure IS NULL")
            .drop("failure")
        )

    pending_ids = identifiers
    if output.folders(_RESPONSES_TABLE):
        pending_ids = materialize(
            identifiers.join(read_responses(), IDENTIFIER_KEY, "left_anti")
        )
    n_batches = math.ceil(pending_ids.count() / limits.answers_per_commit)
    batches = pending_ids.selectExpr(
        *IDENTIFIER_KEY, f"pmod(xxhash64(identifier), {n_batches}) AS wave"
    )
    if n_batches > 1:
        batches = materialize(batches.repartition("wave"), partition_by="wave")
    for batch_id in range(n_batches):
        attempt = output.begin()
        responses = materialize(
            request_pseudonyms(batches.where(f"wave = {batch_id}"), provider, limits)
        )
        attempt.append(_RESPONSES_TABLE, responses)
        attempt.compact(_RESPONSES_TABLE, RESPONSES_SCHEMA)
        attempt.commit()
        if (
            failed_response := responses.where("failure IS NOT NULL")
            .select("failure")
            .first()
        ):
            raise ProviderError(f"pseudonym provider {failed_response.failure}")
    return identifiers.join(read_responses(), IDENTIFIER_KEY)
