"""The energy job: convert mixed sensor lines to joules per interval for the server, CPU plus memory, and GPUs."""

from pyspark.sql import DataFrame, SparkSession

from rackwatt.catalogue import DRAM_POWER, PACKAGE_POWER, POWER_SENSOR, SITE_TAGS
from rackwatt.concurrency import side_by_side
from rackwatt.frames import evaluate_once, with_columns
from rackwatt.functions.tags import serialize_tag_columns, tag
from rackwatt.functions.text import any_of, translate
from rackwatt.operators.energy import energy_joules
from rackwatt.plans.ingest import read_feed, rejected_lines
from rackwatt.scratch import staged
from rackwatt.sinks.line_protocol import write_rendered_lines, render_metrics
from rackwatt.sinks.quarantine import quarantine, clear_valid_payloads

# The output field for each probe's power.
JOULE_FIELDS = {
    "ipmi_sensor": "server_energy_consumption_joules",
    "powerstat_package": "cpu_energy_consumption_joules",
    "nvidia_smi": "gpu_energy_consumption_joules",
}
OUTPUT_KEYS = (*SITE_TAGS, "field")
POWER_COMPONENTS = ("main_watts", "dram_watts")
UNIT_KEYS = ("unit",)


def extract_sensor_power(parsed: DataFrame) -> DataFrame:
    """Extract power readings from parsed lines, setting ``error`` on power lines that lack a site tag.

    All three probes are normalized to one schema so they can be processed in a single pass. Each ``unit`` (a CPU
    package, a GPU or the whole server) draws ``main_watts`` plus ``dram_watts``, which is zero except for packages.
    """
    main_watts_expr = f"""CASE measurement
        WHEN 'ipmi_sensor' THEN IF(tags['name'] = '{POWER_SENSOR}', fields['value'], NULL)
        WHEN 'powerstat_package' THEN fields['{PACKAGE_POWER}']
        WHEN 'nvidia_smi' THEN fields['power_draw'] END"""
    unit_expr = f"CASE measurement WHEN 'powerstat_package' THEN {tag('package')} WHEN 'nvidia_smi' THEN {tag('index')} END"
    readings = with_columns(
        parsed, main_watts=main_watts_expr, **{name: tag(name) for name in SITE_TAGS}
    )
    readings = evaluate_once(
        readings,
        field=translate("measurement", JOULE_FIELDS),
        unit=unit_expr,
        main_watts="main_watts",
        dram_watts=f"IF(measurement = 'powerstat_package', fields['{DRAM_POWER}'], IF(main_watts IS NULL, NULL, 0D))",
    )
    missing_site_tag = any_of(f"{name} IS NULL" for name in SITE_TAGS)
    power_or_errors = readings.where(
        "error IS NOT NULL OR coalesce(main_watts, dram_watts) IS NOT NULL"
    )
    validated = with_columns(
        power_or_errors,
        error=f"coalesce(error, IF({missing_site_tag}, 'missing_site_tag', NULL))",
    )
    return clear_valid_payloads(validated, "line").select(
        *OUTPUT_KEYS, *UNIT_KEYS, *POWER_COMPONENTS, "ts_ns", "seq", "line", "error"
    )


def filter_valid_power_readings(lines: DataFrame) -> DataFrame:
    """Return the rows from ``extract_sensor_power`` that have no error."""
    return lines.where("error IS NULL").drop("line", "error")


def render_joules(joules: DataFrame) -> DataFrame:
    """Render joules as line protocol with site tags only, adding the ``tags``, ``line`` and ``error`` columns."""
    return render_metrics(
        with_columns(joules, tags=serialize_tag_columns(SITE_TAGS)), value="joules"
    )


def publish_joules(
    joules: DataFrame, output: str, token: str | None = None
) -> DataFrame:
    """Write joules as a table and as line protocol."""
    return write_rendered_lines(render_joules(joules).drop("tags"), output, token).drop(
        "error"
    )


def run_energy(
    spark: SparkSession, metric_lines: str, output: str, text: bool = False
) -> DataFrame:
    """Compute joules per interval from sensor lines and write them as ``server`` lines."""
    with staged(
        extract_sensor_power(read_feed(spark, metric_lines, "sensor", text))
    ) as lines, side_by_side(spark) as submit:
        submit(quarantine, output, rejected_lines(lines))
        return publish_joules(
            energy_joules(
                filter_valid_power_readings(lines),
                OUTPUT_KEYS,
                POWER_COMPONENTS,
                UNIT_KEYS,
            ),
            output,
        )
