"""Queries over captures: machine flows, snapshots, snapshot exports and reports."""

from pyspark.sql import DataFrame, SparkSession

from beltline.capacity import bonuses, flows, miners, reports, snapshots
from beltline.capacity.captures import (
    SITE_KEY,
    build_with_bounded_scans,
    repartition_by_capture,
)
from beltline.capacity.export import SnapshotExport
from beltline.chain import run_chain
from beltline.operators.sampling import sampling_report
from beltline.operators.skew import find_hot_keys
from beltline.sources.lake import Destination
from beltline.sources.tables import TableFolder, Tables


def tier_tech_ranking(spark: SparkSession, folder: str) -> DataFrame:
    """Rank the technologies that grant the three bonus tiers, highest tier first.

    Bonuses depend on this ranking, so a warning is emitted if the catalog has too few of them.
    """
    tiers_df = bonuses.rank_tier_techs(TableFolder(spark, folder)["techs"])
    # Called only for its side effect: resolving the tiers emits the warning.
    bonuses.get_tier_bonus_indexes(tiers_df)
    return tiers_df


def capture_bonuses(spark: SparkSession, folder: str) -> DataFrame:
    """Return the research bonuses a game had unlocked at each capture.

    Assemblers and labs apply either the productivity bonus or the speed bonus.
    """
    return bonuses.get_capture_bonuses(TableFolder(spark, folder))


def miner_products(spark: SparkSession, folder: str) -> DataFrame:
    """Return each miner's output item, its source vein and whether it is an advanced miner."""
    return miners.get_working_miners(TableFolder(spark, folder)).select(
        *SITE_KEY,
        "slot",
        "miner_type",
        "vein_id",
        "item_id",
        "vein_amount",
        "is_advanced"
    )


def miner_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute items per minute for each pump, oil well and ore miner, applying the belt limit."""
    tables = TableFolder(spark, folder)
    return flows.miner_flows(miners.get_working_miners(tables), tables["game_states"])


def assembler_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute items consumed and produced per minute, one row per assembler and recipe entry."""
    tables = TableFolder(spark, folder)
    return flows.assembler_flows(
        tables["machines"], bonuses.get_capture_bonuses(tables)
    )


def lab_matrix_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute items consumed and produced per minute by each lab that runs a recipe."""
    tables = TableFolder(spark, folder)
    return flows.lab_matrix_flows(
        tables["machines"], bonuses.get_capture_bonuses(tables)
    )


def lab_research_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute items consumed per minute by each lab for the technology it is researching."""
    tables = TableFolder(spark, folder)
    research_df = flows.join_research(
        tables["machines"], tables["techs"], tables["game_states"]
    )
    return flows.lab_research_flows(research_df)


def collector_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute items collected per minute for each collector station and gas."""
    tables = TableFolder(spark, folder)
    return flows.collector_flows(
        tables["machines"], tables["planets"], tables["game_states"]
    )


def fractionator_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute items converted per minute by each fractionator, as an input and an output flow."""
    return flows.fractionator_flows(TableFolder(spark, folder)["machines"])


def launcher_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute ammunition consumed per minute by each ejector and silo."""
    return flows.launcher_flows(TableFolder(spark, folder)["machines"])


def power_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each generator's fuel, product and catalyst flows in items per minute."""
    return flows.power_flows(TableFolder(spark, folder)["machines"])


def _compute_machine_flows(tables: Tables) -> DataFrame:
    return flows.machine_flows(repartition_by_capture(tables))


def machine_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return all machine-level flows, the detail rows that snapshots are aggregated from."""
    return build_with_bounded_scans(TableFolder(spark, folder), _compute_machine_flows)


def capacity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate all flows by capture, planet and item ID, without joining names."""
    return build_with_bounded_scans(
        TableFolder(spark, folder),
        lambda tables: snapshots.rollup_capacity(_compute_machine_flows(tables)),
    )


def production_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Return theoretical and actual production and consumption per capture, planet and item.

    These metric records feed the exports, the history table and the change stream.
    """
    return build_with_bounded_scans(
        TableFolder(spark, folder), snapshots.production_snapshot
    )


def capture_sampling(spark: SparkSession, folder: str) -> DataFrame:
    """Sample captures for export, each at least 30 game seconds after the previous sample.

    ``gap`` and ``skipped`` show how much the sampling drops.
    """
    return sampling_report(TableFolder(spark, folder)["game_states"], "game_id", "tick")


def snapshot_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write a JSON document per sampled capture and list the documents with control totals.

    Each game's latest document is also published as its current export file.
    """
    export = SnapshotExport(Destination.scratch(spark, "exports"))
    export.archive_snapshots(TableFolder(spark, folder))
    export.publish_current()
    return export.read()


def machines_to_current_state(spark: SparkSession, folder: str) -> DataFrame:
    """Run the full pipeline on raw captures and return the resulting current state.

    Every stage is written to storage and read back, so this also serves as an end-to-end check.
    """
    return run_chain(
        TableFolder(spark, folder), Destination.scratch(spark, "chain_state")
    )


def pool_occupancy(spark: SparkSession, folder: str) -> DataFrame:
    """Report machine pool occupancy per planet, which shows how much has been dismantled."""
    return reports.pool_occupancy(TableFolder(spark, folder)["machines"])


def unreported_actuals(spark: SparkSession, folder: str) -> DataFrame:
    """Find items with measured production or consumption but no machine flow on that planet.

    Snapshots have no records for these items, so their totals are understated by these amounts.
    """
    return build_with_bounded_scans(
        TableFolder(spark, folder), snapshots.unreported_actuals
    )


def unloadable_records(spark: SparkSession, folder: str) -> DataFrame:
    """Report planets whose snapshot records violate history table constraints, with reasons."""
    return build_with_bounded_scans(
        TableFolder(spark, folder),
        lambda tables: snapshots.find_constraint_violations(
            snapshots.production_snapshot(tables)
        ),
    )


def belt_cap_losses(spark: SparkSession, folder: str) -> DataFrame:
    """Report where belt capacity limits miner output, and how much output is lost.

    These locations would benefit from advanced miners.
    """
    tables = TableFolder(spark, folder)
    return miners.belt_cap_losses(
        miners.get_working_miners(tables), tables["game_states"]
    )


def bonus_upgrade_gain(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each game's current crafting rates with its rates at the highest bonus tier."""
    return reports.bonus_upgrade_gain(TableFolder(spark, folder))


def machine_churn(spark: SparkSession, folder: str) -> DataFrame:
    """Count machines built, removed or switched to another recipe between consecutive captures."""
    return reports.machine_churn(TableFolder(spark, folder)["machines"])


def vein_depletion(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate each vein's depletion rate and remaining lifetime, to warn before it runs out."""
    return reports.vein_depletion(TableFolder(spark, folder)["veins"])


def tech_unlock_times(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize how many games have unlocked each technology, and at which ticks."""
    tables = TableFolder(spark, folder)
    return reports.tech_unlock_times(tables["game_states"], tables["techs"])


def capture_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count machines per capture with a missing game state, planet, vein, entity or technology.

    Metrics from the affected captures are understated and should be treated with caution.
    """
    return reports.capture_integrity_audit(TableFolder(spark, folder))


def approx_heavy_games(spark: SparkSession, folder: str) -> DataFrame:
    """Find games that account for at least 1% of all machine rows, to guide partition sizing."""
    return find_hot_keys(TableFolder(spark, folder)["machines"], "game_id")
