"""User-defined stateful processing per series.

A script is a function ``script(row, state, **constants)``. It receives each row of a series as a dict, in time order,
along with a mutable state dict scoped to that series. It returns or yields zero or more output dicts. Like any Spark
function it may be re-executed, so it must depend only on its arguments, and its state must be picklable.
"""

import itertools
import pickle
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from operator import itemgetter
from typing import Any

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from rackwatt.frames import with_columns
from rackwatt.operators.arrow_rows import from_tuples, tuples
from rackwatt.operators.joins import null_safe_join
from rackwatt.operators.ordered import Cuts, earliest_by_key, compute_skew_boundaries
from rackwatt.operators.transforms import union_points
from rackwatt.scratch import materialize

Script = Callable[..., Iterable[Mapping[str, Any]] | None]


def apply_per_series(
    series: DataFrame,
    keys: Sequence[str],
    script: Script,
    schema: str,
    constants: Mapping[str, Any] | None = None,
    may_start_cold: bool = False,
) -> DataFrame:
    """Run ``script`` over each series from its first row and return the output with the given ``schema``.

    Spark sorts each series and streams its rows in Arrow batches, so memory use does not grow with series length.
    Each series runs in one task. Set ``may_start_cold`` if the script can safely be started mid-series with empty
    state: skewed series are then distributed across all tasks, with the same result.

    ``rackwatt.streaming.operators.apply_per_series`` runs the same script on a stream.
    """
    run = partial(
        run_blocks,
        keys=keys,
        script=partial(script, **(constants or {})),
        schema=schema,
    )
    rows = as_single_block(series)
    cuts = compute_skew_boundaries(series, keys) if may_start_cold else Cuts()
    if not cuts:
        return extract_script_output(run(rows))
    skewed_rows = materialize(
        with_columns(rows.where(cuts.hot), _block=cuts.block("ts_ns")), "hot-blocks"
    )
    return extract_script_output(
        run(rows.where(f"NOT {cuts.hot}")).unionByName(
            _run_skewed_series(skewed_rows, keys, run)
        )
    )


def as_single_block(series: DataFrame) -> DataFrame:
    """Prepare input for ``run_blocks``, treating each series as a single block with no initial state."""
    return with_columns(series, _block="0", _start="CAST(NULL AS BINARY)")


def extract_script_output(results: DataFrame) -> DataFrame:
    """Extract the script's output rows from the results of ``run_blocks``."""
    return results.where("_end IS NULL").select("_emitted.*")


def run_blocks(
    rows: DataFrame, keys: Sequence[str], script: Script, schema: str
) -> DataFrame:
    """Run ``script`` per series and ``_block``, restoring pickled state from a leading ``_start`` row if present.

    Returns one row per ``_emitted`` record, plus one row per block with its ``_start`` and ``_end`` state.
    """
    block_keys = [*keys, "_block"]
    columns = rows.columns
    output_schema = rows.select(*block_keys).schema.add(
        "_emitted", StructType.fromDDL(schema)
    )
    output_schema = output_schema.add("_start", "binary").add("_end", "binary")
    arrow_schema = to_arrow_schema(output_schema)

    def process_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        records = (
            dict(zip(columns, values, strict=True)) for values in tuples(batches)
        )
        for group_key, group_rows in itertools.groupby(
            records, itemgetter(*block_keys)
        ):
            start_state, state = None, {}
            for row in group_rows:
                del row["_block"]
                if pickled_state := row.pop("_start"):
                    start_state, state = pickled_state, pickle.loads(pickled_state)
                else:
                    yield from (
                        (*group_key, dict(emitted), None, None)
                        for emitted in script(row, state) or ()
                    )
            yield *group_key, None, start_state, pickle.dumps(state)

    sort_cols = ["ts_ns", "seq"] if "seq" in columns else ["ts_ns"]
    sorted_rows = rows.repartition(*block_keys).sortWithinPartitions(
        *block_keys, *sort_cols
    )
    return sorted_rows.mapInArrow(
        lambda batches: from_tuples(process_partition(batches), arrow_schema),
        output_schema,
    )


def _run_skewed_series(
    rows: DataFrame, keys: Sequence[str], run: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Process blocks of skewed series in at most three passes, keeping only output computed from the correct state.

    The first pass starts every block with empty state. Most scripts depend only on recent rows, so the blocks still
    *end* in the correct state, and a second parallel pass seeded with those states produces the final output. If a
    block was seeded with the wrong state, its series is reprocessed sequentially from that block onward.
    """

    def with_expected_state(results: DataFrame) -> DataFrame:
        prev_end_state = (
            f"lag(_end) OVER (PARTITION BY {', '.join(keys)} ORDER BY _block)"
        )
        return with_columns(
            results.where("_end IS NOT NULL").drop("_emitted"), _due=prev_end_state
        )

    def to_start_states(blocks: DataFrame) -> DataFrame:
        return blocks.where("_due IS NOT NULL").selectExpr(
            *keys, "_block", "_due AS _start"
        )

    second_pass = materialize(
        run(union_points(rows, to_start_states(with_expected_state(run(rows))))),
        "script-results",
    )
    stale_blocks = to_start_states(
        with_expected_state(second_pass).where("NOT _due <=> _start")
    )
    restart_states = materialize(
        earliest_by_key(stale_blocks, keys, ["_block"]), "script-restarts"
    )
    restart_blocks = restart_states.selectExpr(*keys, "_block AS _restart")
    valid_results = (
        null_safe_join(second_pass, restart_blocks, keys)
        .where("(_block >= _restart) IS NOT TRUE")
        .drop("_restart")
    )
    remaining = with_columns(
        null_safe_join(rows, restart_blocks, keys, "inner").where("_block >= _restart"),
        _block="_restart",
    )
    return valid_results.unionByName(
        run(union_points(remaining.drop("_restart"), restart_states))
    )


def dead_band(row: dict, state: dict, band: float) -> Iterator[dict]:
    """Apply a deadband filter: suppress readings less than ``band`` from the last emitted ``watts``.

    Each emitted row reports the number of readings ``skipped`` since the previous one.
    """
    if state and abs(row["watts"] - state["watts"]) < band:
        state["skipped"] += 1
    else:
        yield {**row, "skipped": state.get("skipped", 0)}
        state.update(watts=row["watts"], skipped=0)
