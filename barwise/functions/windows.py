"""Window specs and column expressions shared by the bar operators.

All series logic is expressed with built-in Spark functions so that it stays
inside whole-stage code generation.  A series is one symbol's rows in date
order; every window is partitioned by the series key, so a single hash
exchange on the symbol feeds every indicator of a job.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence
from itertools import zip_longest

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

KEY = "symbol"
TIME = "date"


def spread_by_key(df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Hash-partition rows by key into ``spark.sql.shuffle.partitions`` parts.

    Used before grouped pandas functions whose work per group is heavy (model
    fits): an explicit partition count is not coalesced by adaptive
    execution, so groups stay spread over all task slots, and the grouping
    that follows reuses this partitioning without another exchange.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n, *keys)


def new_stage(df: DataFrame, keys: Sequence[str] = (KEY,)) -> DataFrame:
    """Shuffle rows that :func:`spread_by_key` brought together, so that what follows is a stage of its own.

    Windows compile many classes, and a Spark process keeps only the last 100 by default
    (``spark.sql.codegen.cache.maxEntries``). In a stage that needs more, every task compiles
    them all again. Spark leaves out a shuffle that changes nothing, so this one makes one part more.
    """
    n = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartition(n + 1, *keys)


def param(value: Column | float | int | bool | str) -> Column:
    """A setting as a column: one value for all rows, or a column that is constant within each series."""
    return value if isinstance(value, Column) else F.lit(value)


def key_schema(df: DataFrame, keys: Sequence[str]) -> str:
    """The key columns of ``df`` as the start of a schema."""
    return ", ".join(f"{k} {df.schema[k].dataType.simpleString()}" for k in keys)


def series_window(keys: Sequence[str] = (KEY,), time: str = TIME) -> WindowSpec:
    """Rows of one series in time order."""
    return Window.partitionBy(*keys).orderBy(time)


def running(w: WindowSpec) -> WindowSpec:
    """From the first row of the series up to and including the current row."""
    return w.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def whole(keys: Sequence[str] = (KEY,)) -> WindowSpec:
    """Every row of the series (for per-series aggregates broadcast to rows)."""
    return Window.partitionBy(*keys)


def trailing(w: WindowSpec, n: int) -> WindowSpec:
    """The current row and the ``n - 1`` rows before it."""
    return w.rowsBetween(-(n - 1), Window.currentRow)


def roll(agg, x: Column | str, n: int, w: WindowSpec) -> Column:
    """``agg(x)`` over the trailing ``n`` rows, NULL unless all ``n`` exist.

    Spark aggregates whatever a short frame holds; a full-window guard makes
    the first value appear at zero-based row ``n - 1`` (or later when ``x``
    itself has leading NULLs).
    """
    x = F.col(x) if isinstance(x, str) else x
    frame = trailing(w, n)
    return F.when(F.count(x).over(frame) == n, agg(x).over(frame))


def _parts(n: int, shorter: Sequence[int]) -> int | None:
    """The longest shorter window that ``n`` is a multiple of."""
    return max((m for m in shorter if n % m == 0 and m < n), default=None)


#: One part of an indicator: it needs columns of the parts before it, and nothing of other indicators.
Step = Callable[[DataFrame], DataFrame]


def in_step(df: DataFrame, *indicators: Sequence[Step]) -> DataFrame:
    """Apply the first steps of all indicators, then their second ones, and so on.

    Windows that follow each other and don't need each other's results are one operator to
    Spark, so several indicators take as many passes over the rows as the longest of them.
    """
    for steps in zip_longest(*indicators):
        for step in filter(None, steps):
            df = step(df)
    return df


def _with(columns: dict[str, Column]) -> Step:
    return lambda df: df.withColumns(columns)


def drop_parts(df: DataFrame) -> DataFrame:
    """Remove the shorter windows that longer ones were put together from."""
    return df.drop(*[c for c in df.columns if c.startswith("__part_")])


def sum_steps(x: str, windows: dict[int, str], w: WindowSpec, first: int = 10) -> list[Step]:
    """The steps of :func:`longer_sums`; :func:`drop_parts` removes their helpers."""
    sums = {first: f"__part_{x}_sum{first}"} if any(n % first == 0 and n > first for n in windows) else {}
    steps = [_with({c: roll(F.sum, x, n, w)}) for n, c in sums.items()]
    for n in sorted(windows):
        m = _parts(n, list(sums))
        total = sum((F.lag(sums[m], m * i).over(w) for i in range(1, n // m)), F.col(sums[m])) if m else roll(F.sum, x, n, w)
        steps.append(_with({windows[n]: total}))
        sums[n] = windows[n]
    return steps


def longer_sums(df: DataFrame, x: str, windows: dict[int, str], w: WindowSpec, first: int = 10) -> DataFrame:
    """Sums of ``x`` over trailing windows, NULL unless all rows exist; ``windows`` maps lengths to columns.

    Spark adds up the whole frame again for every row. So only ``first`` rows are summed
    that way; a longer window adds the sums of the windows that it consists of.
    """
    return drop_parts(in_step(df, sum_steps(x, windows, w, first)))


def deviation_steps(x: str, windows: dict[int, str], w: WindowSpec, first: int = 7) -> list[Step]:
    """The steps of :func:`longer_deviations`; :func:`drop_parts` removes their helpers."""
    done: dict[int, str] = {}
    steps: list[Step] = []
    helper = {first: f"__part_{x}_std{first}"} if first not in windows and any(n % first == 0 and n > first for n in windows) else {}
    for n, out in sorted((helper | windows).items()):
        m = _parts(n, list(done))
        steps.append(_merged_deviation(out, done[m], n, m, w) if m else
                     _with({out: roll(F.stddev_samp, x, n, w), f"__part_{out}_mean": F.avg(x).over(trailing(w, n))}))
        done[n] = out
    return steps


def _merged_deviation(out: str, part: str, n: int, m: int, w: WindowSpec) -> Step:
    """The deviation of ``n`` rows from those of the ``m``-row windows that they consist of."""
    earlier = range(1, n // m)
    lags = {f"__{out}_{kind}{i}": F.lag(c, m * i).over(w) for kind, c in (("m", f"__part_{part}_mean"), ("s", part)) for i in earlier}
    base = F.col(f"__part_{part}_mean")
    apart = [F.lit(0.0), *(F.col(f"__{out}_m{i}") - base for i in earlier)]
    centre = sum(apart) / len(apart)
    within = [F.col(part), *(F.col(f"__{out}_s{i}") for i in earlier)]
    squares = sum(s * s * (m - 1) for s in within) + sum((a - centre) * (a - centre) for a in apart) * m
    return lambda df: df.withColumns(lags).withColumns({out: F.sqrt(squares / (n - 1)), f"__part_{out}_mean": base + centre}).drop(*lags)


def longer_deviations(df: DataFrame, x: str, windows: dict[int, str], w: WindowSpec, first: int = 7) -> DataFrame:
    """Sample standard deviations of ``x`` over trailing windows, NULL unless all rows exist.

    A window that consists of shorter ones, the shortest of ``first`` rows, merges their means
    and deviations. Nothing is subtracted from running totals, so equal values still deviate by exactly 0.
    """
    return drop_parts(in_step(df, deviation_steps(x, windows, w, first)))


def ratio(a: Column, b: Column) -> Column:
    """``a / b`` that yields NULL instead of failing when ``b`` is 0."""
    return F.try_divide(a, b)


def log_ratio(a: Column, b: Column) -> Column:
    """``ln(a / b)``; NULL for a zero divisor or a non-positive ratio."""
    r = ratio(a, b)
    return F.when(r > 0, F.ln(r))


def nan_to_null(c: Column) -> Column:
    """Map floating NaN to SQL NULL so that NULL is the only missing value."""
    return F.nanvl(c, F.lit(None).cast("double"))


def ema_block_length(alpha: float) -> int:
    """Rows after which an EMA weight falls below 1e-18 (double precision)."""
    d = 1.0 - alpha
    if d <= 0.0:
        return 1
    return max(1, int(math.ceil(math.log(1e-18) / math.log(d))))


# Block length shared by every EMA whose weights decay within it and whose
# scale factor d**-L stays far inside the double range.  Sharing one block
# column lets all EMAs of a plan reuse one sort and one partitioning.
SHARED_BLOCK = 600


def block_length(alpha: float) -> int:
    need = ema_block_length(alpha)
    d = 1.0 - alpha
    if need <= SHARED_BLOCK and d > 0.0 and SHARED_BLOCK * -math.log10(d) < 290:
        return SHARED_BLOCK
    return need


def with_positions(df: DataFrame, keys: Sequence[str] = (KEY,), time: str = TIME) -> DataFrame:
    """Each row's position in its series as the helper ``__pos``, which all averages of :func:`emas` share."""
    return df if "__pos" in df.columns else df.withColumn("__pos", F.row_number().over(series_window(keys, time)) - 1)


def ema(df: DataFrame, x: str, out: str, *, alpha: float | None = None,
        span: float | None = None, min_periods: int = 0,
        keys: Sequence[str] = (KEY,), time: str = TIME) -> DataFrame:
    """Recursive exponential moving average, computed with windows only.

    ``y0 = x0`` at the first non-NULL ``x`` of the series and
    ``y_t = (1 - alpha) * y_(t-1) + alpha * x_t`` afterwards (the unadjusted
    form).  Rows before the first non-NULL value, and rows where fewer than
    ``min_periods`` values have entered, are NULL.  See :func:`emas`.
    """
    if (alpha is None) == (span is None):
        raise ValueError("give exactly one of alpha or span")
    if alpha is None:
        alpha = 2.0 / (span + 1.0)
    return emas(df, {out: (x, alpha, min_periods)}, keys=keys, time=time)


def emas(df: DataFrame, specs: dict, *, keys: Sequence[str] = (KEY,), time: str = TIME) -> DataFrame:
    """Several exponential moving averages in one pass.

    ``specs`` maps an output column to ``(input column, alpha, min_periods)``.
    A window cannot read its own previous output, so the recurrence is
    rewritten in closed form.  With ``d = 1 - alpha`` and ``t`` the row
    position in the series, rows are grouped in blocks of ``L`` rows, where
    ``d**L < 1e-18``:

        u      = x at the first non-NULL row, else alpha * x (0 for NULL)
        local  = d**j * sum(u * d**-j)   running within the block (j = t mod L)
        carry  = local at the last row of the previous block, else 0
        y      = local + d**(j + 1) * carry

    Contributions older than one block are below double precision.  EMAs
    share one block column, and every window here is ordered by
    ``(block, time)`` within the series - the same order as ``time`` alone -
    so any number of EMAs costs one sort and three window passes (counts,
    block sums, carries); the block windows, partitioned by ``keys + block``,
    reuse the hash partitioning on ``keys``.  Interior NULL inputs are not
    expected.
    """
    keys = list(keys)
    for out, (x, alpha, _) in specs.items():
        if not 0.0 < alpha <= 1.0:
            raise ValueError(f"alpha of {out} must lie in (0, 1]")
    by_length: dict[int, list] = {}
    for out, (x, alpha, min_periods) in specs.items():
        L = 0 if alpha == 1.0 else block_length(alpha)
        by_length.setdefault(L, []).append((out, x, alpha, min_periods))
    pos = "__pos"
    df = with_positions(df, keys, time)
    for L, group in sorted(by_length.items()):
        if L == 0:
            for out, x, _, min_periods in group:
                n = F.count(x).over(running(series_window(keys, time)))
                df = df.withColumn(out, F.when(F.col(x).isNotNull() & (n >= max(min_periods, 1)), F.col(x)))
            continue
        blk = f"__blk{L}"
        if blk not in df.columns:
            df = df.withColumn(blk, F.floor(F.col(pos) / L))
        ordered = Window.partitionBy(*keys).orderBy(blk, time)
        in_block = Window.partitionBy(*keys, blk).orderBy(time)
        j = (F.col(pos) % L).cast("double")
        df = df.withColumns({f"__{out}_n": F.count(x).over(running(ordered)) for out, x, _, _ in group})
        local = {}
        for out, x, alpha, _ in group:
            d, xcol = 1.0 - alpha, F.col(x)
            first = xcol.isNotNull() & (F.col(f"__{out}_n") == 1)
            u = F.when(first, xcol).otherwise(F.coalesce(xcol * alpha, F.lit(0.0)))
            local[f"__{out}_loc"] = F.pow(F.lit(d), j) * F.sum(u * F.pow(F.lit(d), -j)).over(running(in_block))
        df = df.withColumns(local)
        last_in_block = F.col(pos) % L == L - 1
        before = ordered.rowsBetween(Window.unboundedPreceding, -1)
        outs = {}
        for out, x, alpha, min_periods in group:
            d = 1.0 - alpha
            carry = F.last(F.when(last_in_block, F.col(f"__{out}_loc")), ignorenulls=True).over(before)
            y = F.col(f"__{out}_loc") + F.pow(F.lit(d), j + 1.0) * F.coalesce(carry, F.lit(0.0))
            ready = F.col(f"__{out}_n") >= max(min_periods, 1)
            outs[out] = F.when(F.col(x).isNotNull() & ready, y)
        df = df.withColumns(outs)
        df = df.drop(*[f"__{out}_{s}" for out, *_ in group for s in ("n", "loc")])
    return df


def smoothed_window(alpha: float, keys: Sequence[str] = (KEY,), time: str = TIME) -> WindowSpec:
    """Rows in time order, as :func:`emas` leaves them: windows over it need no further sort."""
    if alpha == 1.0:
        return series_window(keys, time)
    return Window.partitionBy(*keys).orderBy(f"__blk{block_length(alpha)}", time)


def drop_helpers(df: DataFrame) -> DataFrame:
    """Remove the position and block columns the EMAs share."""
    return df.drop(*[c for c in df.columns if c == "__pos" or c.startswith("__blk")])
