"""The footprint job: compute hourly energy and emissions per pod from the raw feeds."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.analytics.facilities import facility_power_hourly
from rackwatt.analytics.servers import server_power_minutes
from rackwatt.analytics.tenants import pod_energy_hourly, with_carbon_footprint
from rackwatt.concurrency import side_by_side
from rackwatt.plans.facility import build_item_metrics, merge_readings
from rackwatt.plans.host import container_cpu_metrics
from rackwatt.scratch import materialize
from rackwatt.sinks.tables import Table
from rackwatt.sources.grid_polls import read_grid_history
from rackwatt.sources.inventory import read_pod_labels
from rackwatt.sources.tables import read_table


def footprint_table(spark: SparkSession, output: str) -> Table:
    """Return the hourly pod footprint table under ``output``, partitioned by facility and day."""
    return Table(
        spark,
        f"{output}/footprint",
        partition_by="facility_id",
        sort_by="hour_start",
        daily=True,
    )


def run_footprint(
    spark: SparkSession,
    host_points: str,
    scrape_pages: str,
    container_listings: str,
    item_polls: str,
    monitor_hosts: str,
    facilities: str,
    grid_polls: str,
    output: str,
) -> DataFrame:
    """Store each pod's hourly share of server energy, with facility overhead, emissions and renewable energy.

    The table is fully overwritten, so reruns on the same feeds are idempotent.
    """

    def compute_hourly_facility_power() -> DataFrame:
        facilities_df = read_table(spark, "facilities", facilities)
        hosts = read_table(spark, "monitor_hosts", monitor_hosts)
        meter_readings = build_item_metrics(
            read_table(spark, "item_polls", item_polls), facilities_df, hosts
        )
        grid_entries = read_grid_history(read_table(spark, "grid_polls", grid_polls))
        return materialize(
            facility_power_hourly(merge_readings(meter_readings, grid_entries)),
            "facility-hours",
        )

    with side_by_side(spark) as submit:
        facility_power_future = submit(compute_hourly_facility_power)
        server_power = server_power_minutes(
            read_table(spark, "host_points", host_points)
        )
        cpu_utilization = container_cpu_metrics(
            read_table(spark, "scrape_pages", scrape_pages)
        )
        pod_labels = read_pod_labels(
            read_table(spark, "container_listings", container_listings)
        )
        pod_energy = materialize(
            pod_energy_hourly(server_power, cpu_utilization, pod_labels), "pod-energy"
        )
    table = footprint_table(spark, output)
    table.replace(with_carbon_footprint(pod_energy, facility_power_future.result()))
    return table.read()
