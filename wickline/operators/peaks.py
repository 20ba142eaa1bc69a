"""Support and resistance levels within each bar's trailing window frame.

Peaks are defined over a frame's non-null candle body tops in time order. A *peak* is a run of
equal values with a lower value on both sides within that sequence. Its position is the zero-based
index of the run's midpoint. A *dip* is a peak of the negated body bottoms.

Adjacent frames share almost all their peaks, so frames are not searched individually. Window
functions detect each peak once per slice, and each frame selects a contiguous range of those peaks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_min,
    array_repeat,
    coalesce,
    col,
    collect_list,
    count,
    expr,
    get,
    last,
    least,
    lit,
    shiftright,
    struct,
    transform,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, IntegerType, StructField, StructType

from wickline.functions.numbers import finite_or_null
from wickline.functions.prices import body_bottom, body_top
from wickline.functions.times import to_seconds
from wickline.operators.crowding import (
    COPIES,
    slice_with_copy_counts,
    unslice_restoring_copies,
)
from wickline.operators.instants import deduplicate_by_timestamp
from wickline.operators.peak_criteria import (
    FramePeakFilter,
    PeakCriteria,
    normalize_bounds,
)
from wickline.operators.slices import (
    IS_OVERLAP,
    SECOND,
    SLICE,
    before,
    slice_window,
    cumulative_window,
)
from wickline.schema import CLOSE, HOURLY, OPEN, Series

PEAK, DIP = "peak", "dip"
DEFAULT_PEAK_CRITERIA = PeakCriteria()

# Frames are filtered in batches of this size to bound memory usage per task.
_FRAMES_PER_BATCH = 1_024


def oriented_price(kind: str) -> Column:
    """Return the price to search for peaks: the body top, or the negated body bottom for dips."""
    if kind not in (PEAK, DIP):
        raise ValueError(f"A level is a {PEAK!r} or a {DIP!r}, got {kind!r}.")
    return body_top() if kind == PEAK else -body_bottom()


def with_support_resistance(
    bars: DataFrame,
    days: int = 28,
    criteria: PeakCriteria = DEFAULT_PEAK_CRITERIA,
    series: Series = HOURLY,
    kinds: Sequence[str] = (PEAK, DIP),
) -> DataFrame:
    """Add each bar's candle body bounds and the ``peak_indices`` and ``dip_indices`` of its frame.

    Duplicate rows are preserved, and each one occupies its own position.
    """
    seconds = to_seconds(days, "days")
    sliced = slice_with_copy_counts(bars, series, seconds)
    peaks_df = _locate_peaks(sliced, series, seconds, criteria, kinds)
    if criteria.depends_on_frame:
        indices_df = _filter_peaks_by_frame(
            peaks_df, series, criteria, kinds, sliced.columns
        )
    else:
        index_cols = {
            f"{kind}_indices": _peaks_in_frame(kind, _position_in_frame)
            for kind in kinds
        }
        indices_df = _with_slice_lists(peaks_df, series, kinds, "position").withColumns(
            index_cols
        )
    return unslice_restoring_copies(indices_df).select(
        *bars.columns,
        body_top().alias("upper_bound"),
        body_bottom().alias("lower_bound"),
        *[f"{kind}_indices" for kind in kinds],
    )


def nearest_levels(
    bars: DataFrame, days: int = 28, series: Series = HOURLY
) -> DataFrame:
    """Return the nearest dip below and peak above the close within each distinct bar's frame."""
    seconds = to_seconds(days, "days")
    kinds = (PEAK, DIP)
    deduped = deduplicate_by_timestamp(bars, series, OPEN, CLOSE).withColumn(
        CLOSE, finite_or_null(CLOSE)
    )
    series = series.deduplicated()
    sliced = slice_with_copy_counts(deduped, series, seconds)
    peaks_df = _locate_peaks(sliced, series, seconds, DEFAULT_PEAK_CRITERIA, kinds)

    def min_height_above(kind: str, price: Column) -> Column:
        return array_min(
            _peaks_in_frame(kind, lambda height: when(height > price, height))
        )

    return (
        _with_slice_lists(peaks_df, series, kinds, "height")
        .where(~col(IS_OVERLAP))
        .select(
            *series.instant,
            CLOSE,
            (-min_height_above(DIP, -col(CLOSE))).alias("support_price"),
            min_height_above(PEAK, col(CLOSE)).alias("resistance_price"),
        )
    )


def _locate_peaks(
    sliced: DataFrame,
    series: Series,
    seconds: int,
    criteria: PeakCriteria,
    kinds: Sequence[str],
) -> DataFrame:
    """Find each slice's peaks and the range of peaks within each row's frame.

    Positions are value offsets from the start of the slice. For each kind, add ``_<kind>``, set on
    the first lower bar after a peak, and the peak index range ``[_<kind>_from, _<kind>_to)``.
    """
    time_window = slice_window(series)
    row_window = time_window.orderBy(
        SECOND, *([series.sequence] if series.sequence else [OPEN, CLOSE])
    )
    before_frame = time_window.rangeBetween(Window.unboundedPreceding, -seconds - 1)
    through_frame = time_window.rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    weight, end = col("_weight"), col("_end")

    # Each step depends on the previous one. All steps share one sort and handle every kind at once.
    price_cols = {"_weight": when(body_top().isNotNull(), col(COPIES)).otherwise(0)}
    neighbour_cols = {"_end": F.sum(weight).over(cumulative_window(row_window))}
    run_cols = {}
    peak_cols = {}
    next_peak_cols = {}
    clamped_cols = {}
    frame_cols = {
        "_frame_start": coalesce(F.sum(weight).over(before_frame), lit(0)),
        "_frame_stop": F.sum(weight).over(through_frame),
    }
    for kind in kinds:
        price = col(f"_{kind}_price")
        prev_price = col(f"_{kind}_previous")
        run_start = struct(
            (end - weight).alias("start"), prev_price.alias("rises_from")
        )
        precedes_peak = (weight > 0) & (end == col(f"_{kind}_next_start"))

        price_cols[f"_{kind}_price"] = oriented_price(kind)
        neighbour_cols[f"_{kind}_previous"] = last(price, ignorenulls=True).over(
            before(row_window)
        )
        run_cols[f"_{kind}_run"] = last(
            when(price != prev_price, run_start), ignorenulls=True
        ).over(before(row_window))
        peak_cols[f"_{kind}"] = _preceding_peak(kind, end - weight, criteria)
        next_peak_cols[f"_{kind}_next_start"] = expr(
            f"lead(_{kind}.start) IGNORE NULLS"
        ).over(row_window)
        frame_cols[f"_{kind}_from"] = count(when(precedes_peak, 1)).over(before_frame)
        frame_cols[f"_{kind}_to"] = count(f"_{kind}").over(through_frame)
        # Clamp the range: a frame entirely within a plateau is past its start but before its end.
        clamped_cols[f"_{kind}_from"] = least(f"_{kind}_from", f"_{kind}_to")
    for step in (
        price_cols,
        neighbour_cols,
        run_cols,
        peak_cols,
        next_peak_cols,
        frame_cols,
        clamped_cols,
    ):
        sliced = sliced.withColumns(step)
    return sliced


def _preceding_peak(kind: str, current_start: Column, criteria: PeakCriteria) -> Column:
    """Return the run just before this bar if it is a peak meeting the frame-independent criteria."""
    run, height, next_price = (
        col(f"_{kind}_{suffix}") for suffix in ("run", "previous", "price")
    )
    plateau_size = current_start - run["start"]
    is_peak = (run["rises_from"] < height) & (next_price < height)
    height_double = height.cast("double")
    if criteria.plateau_size is not None:
        is_peak &= plateau_size.between(*normalize_bounds(criteria.plateau_size))
    if criteria.height is not None:
        is_peak &= height_double.between(*normalize_bounds(criteria.height))
    if criteria.threshold is not None:
        # The rise is zero when the midpoint's neighbour is on the same plateau.
        for neighbour, max_size in ((run["rises_from"], 2), (next_price, 1)):
            rise = when(plateau_size <= max_size, height_double - neighbour).otherwise(
                0.0
            )
            is_peak &= rise.between(*normalize_bounds(criteria.threshold))
    position = run["start"] + shiftright(plateau_size - 1, 1)
    peak = struct(
        run["start"].alias("start"), position.alias("position"), height.alias("height")
    )
    return when(is_peak, peak)


def _with_slice_lists(
    peaks_df: DataFrame, series: Series, kinds: Sequence[str], field: str
) -> DataFrame:
    full_window = slice_window(series).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    list_cols = {
        f"_{kind}_list": collect_list(f"_{kind}.{field}").over(full_window)
        for kind in kinds
    }
    return peaks_df.withColumns(list_cols)


def _peaks_in_frame(kind: str, convert: Callable[[Column], Column]) -> Column:
    """Map ``convert`` over the frame's peaks, by index because ``slice`` copies the whole array."""
    start, stop = (col(f"_{kind}_{bound}").cast("int") for bound in ("from", "to"))
    offsets = array_repeat(start, stop - start)
    return transform(
        offsets, lambda offset, i: convert(get(f"_{kind}_list", offset + i))
    )


def _position_in_frame(position: Column) -> Column:
    return (position - col("_frame_start")).cast("int")


def _filter_peaks_by_frame(
    peaks_df: DataFrame,
    series: Series,
    criteria: PeakCriteria,
    kinds: Sequence[str],
    passthrough_cols: list[str],
) -> DataFrame:
    """List the peaks that meet the criteria in each frame.

    The input is already partitioned by slice, so no shuffle is needed. Spacing criteria require
    greedy selection, and shape criteria require searching outward from each peak. Neither is
    practical in SQL, so both run vectorized over one slice at a time.
    """
    input_df = peaks_df.select(
        *passthrough_cols,
        *["_weight", "_end", "_frame_start", "_frame_stop"],
        *[f"_{kind}_{suffix}" for kind in kinds for suffix in ("price", "from", "to")],
        *[col(f"_{kind}.position").alias(f"_{kind}_position") for kind in kinds],
    )
    index_fields = [
        StructField(f"{kind}_indices", ArrayType(IntegerType())) for kind in kinds
    ]
    schema = StructType(
        [input_df.schema[name] for name in passthrough_cols] + index_fields
    )
    arrow_schema = to_arrow_schema(schema)

    def filter_slice_peaks(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches).sort_by("_end")
        priced_rows = table.filter(table["_weight"].to_numpy() > 0)
        peak_filters = {
            kind: FramePeakFilter(
                criteria,
                values=priced_rows[f"_{kind}_price"].to_numpy().astype(np.float64),
                ends=priced_rows["_end"].to_numpy(),
                positions=priced_rows[f"_{kind}_position"].drop_null().to_numpy(),
            )
            for kind in kinds
        }
        output_rows = table.filter(~table[IS_OVERLAP].to_numpy())
        for batch in (
            output_rows.to_batches(_FRAMES_PER_BATCH) if output_rows.num_rows else []
        ):
            result = batch.select(passthrough_cols)
            for kind, peak_filter in peak_filters.items():
                bound_cols = (
                    "_frame_start",
                    "_frame_stop",
                    f"_{kind}_from",
                    f"_{kind}_to",
                )
                counts, indices = peak_filter.select(
                    *[batch[name].to_numpy() for name in bound_cols]
                )
                offsets = pa.array(np.concatenate([[0], np.cumsum(counts)]), pa.int32())
                index_lists = pa.ListArray.from_arrays(
                    offsets, pa.array(indices, pa.int32())
                )
                result = result.append_column(f"{kind}_indices", index_lists)
            yield result.cast(arrow_schema)

    return input_df.groupBy(*series.keys, SLICE).applyInArrow(
        filter_slice_peaks, schema
    )
