"""Jobs that load contract lists from CSV and resolve queued requests against them."""

from datetime import date

from pyspark.sql import DataFrame

from tickloom.operators import chains, lookups, masters
from tickloom.sources import csv_files
from tickloom.sources.scratch import cached
from tickloom.sources.store import Store


def refresh_contract_master(
    folder: str, store: Store, exchanges: list[str] | None = None
) -> DataFrame:
    """Load the broker's files for the given exchanges (default: all) and overwrite only those partitions.

    Valid rows go to ``contracts`` and invalid rows to ``quarantined_contracts``. Returns the union of both tables.
    """
    contracts = csv_files.read_contract_files(store.spark, folder, exchanges)
    with cached(
        masters.validate_contracts(contracts).withColumn(
            "exchange", csv_files.exchange_partition_value()
        )
    ) as validated:
        valid = validated.filter("problem IS NULL").drop("problem")
        invalid = validated.filter("problem IS NOT NULL")
        contracts_table = store.table("contracts", "exchange").replace_partitions(
            valid, validated
        )
        quarantine_table = store.table(
            "quarantined_contracts", "exchange"
        ).replace_partitions(invalid, validated)
    return (
        contracts_table.read()
        .unionByName(quarantine_table.read(), allowMissingColumns=True)
        .drop("exchange")
    )


def load_scrip_master(path: str, store: Store, as_of: date) -> DataFrame:
    """Overwrite and return ``live_scrips``. Rows with an unparseable expiry go to ``quarantined_scrips``."""
    with cached(csv_files.read_scrip_file(store.spark, path)) as scrips:
        store.table("quarantined_scrips").replace(
            masters.scrips_with_invalid_expiry(scrips)
        )
        return (
            store.table("live_scrips")
            .replace(masters.live_scrips(scrips, as_of))
            .read()
        )


def resolve_requests(
    requests: DataFrame, instruments: DataFrame, store: Store
) -> DataFrame:
    """Write ``resolved_requests`` and ``failed_requests``, and return their union."""
    with cached(lookups.resolve(requests, instruments)) as results:
        resolved_table = store.table("resolved_requests").replace(
            results.filter("found")
        )
        failed_table = store.table("failed_requests").replace(
            results.filter("NOT found")
        )
    return resolved_table.read().unionByName(failed_table.read())


def list_options_around_atm(
    requests: DataFrame, contracts: DataFrame, store: Store
) -> DataFrame:
    """Return near-the-money contracts per request. Requests lacking a positive deviation go to ``rejected_requests``."""
    store.table("rejected_requests").replace(
        requests.filter(f"NOT ({chains.HAS_MIN_DEVIATION})")
    )
    return chains.options_around_atm(requests, contracts)
