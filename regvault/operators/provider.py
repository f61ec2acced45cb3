"""Call a pseudonym service with batching, bounded concurrency and retries."""

import hashlib
import time
from collections.abc import Callable, Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from itertools import batched, groupby
from operator import itemgetter

from pyspark.sql import DataFrame

from regvault.runtime.rows import map_rows
from regvault.schemas import IDENTIFIER_KEY, TABLE_SCHEMAS

Provider = Callable[[str, list[str]], Mapping[str, int]]

RESPONSES_SCHEMA = f"{TABLE_SCHEMAS['pseudonyms']}, failure string"


@dataclass(frozen=True)
class ProviderLimits:
    """Batching, concurrency and retry limits for a provider.

    At most `max_concurrent` calls run at once, each with up to `batch_size` identifiers of one id
    type. A call that raises is attempted up to `n_tries` times in total, with exponential backoff
    starting at `first_pause` seconds. Results are committed about every `answers_per_commit`
    responses.
    """

    batch_size: int = 5000
    max_concurrent: int = 8
    n_tries: int = 3
    first_pause: float = 0.5
    answers_per_commit: int = 5_000_000


def digest_provider(id_type: str, identifiers: list[str]) -> dict[str, int]:
    """Return stub pseudonyms for test runs. The hash is unkeyed and offers no privacy protection."""

    def hash_identifier(identifier: str) -> int:
        digest = hashlib.sha256(f"{id_type}:{identifier}".encode()).digest()
        return int.from_bytes(digest[:6], "big")

    return {identifier: hash_identifier(identifier) for identifier in identifiers}


def request_pseudonyms(
    identifiers: DataFrame,
    provider: Provider,
    limits: ProviderLimits = ProviderLimits(),
) -> DataFrame:
    """Request a `pseudonym` for each distinct identifier from `provider(id_type, identifiers)`.

    Unresolved identifiers get a `failure` message instead, which never contains an identifier.
    Once a call exhausts its retries, the task stops calling the provider but still completes, so
    earlier responses are kept. Write the result before using it, or every action will call the
    provider again.
    """
    partitioned_ids = identifiers.select(*IDENTIFIER_KEY).repartition(
        limits.max_concurrent, *IDENTIFIER_KEY
    )
    sorted_ids = partitioned_ids.sortWithinPartitions(*IDENTIFIER_KEY)
    return map_rows(
        sorted_ids, partial(_fetch_responses, provider, limits), RESPONSES_SCHEMA
    )


def _fetch_responses(
    provider: Provider, limits: ProviderLimits, wanted: Iterator[dict]
) -> Iterator[dict]:
    error = None
    for id_type, rows in groupby(wanted, key=itemgetter("id_type")):
        for batch in batched(map(itemgetter("identifier"), rows), limits.batch_size):
            response, error = (
                ({}, error)
                if error
                else _call_with_retries(provider, id_type, batch, limits)
            )
            pseudonyms = [response.get(identifier) for identifier in batch]
            failure = error or f"left {pseudonyms.count(None)} of {id_type} unanswered"
            for identifier, pseudonym in zip(batch, pseudonyms):
                result = (
                    {"failure": failure}
                    if pseudonym is None
                    else {"pseudonym": pseudonym}
                )
                yield {"id_type": id_type, "identifier": identifier} | result


def _call_with_retries(
    provider: Provider, id_type: str, batch: tuple[str, ...], limits: ProviderLimits
) -> tuple[Mapping[str, int], str | None]:
    """Call the provider with exponential backoff and return `(response, error)`.

    The error names the exception type but omits its message, which may contain an identifier.
    """
    for attempt in range(limits.n_tries):
        if attempt:
            time.sleep(limits.first_pause * 2 ** (attempt - 1))
        try:
            return provider(id_type, list(batch)), None
        except Exception as error:
            error_type = type(error).__name__
    return {}, f"raised {error_type} for {id_type}"
