"""Changepoint detection and missing-value imputation using a few partner (reference) series.

A series is a struct of nullable ``values`` and ascending integer ``starts``. Values are stored in
equal-length blocks, such as years, each covering consecutive times from its start. Spark joins
each series to an array of its partners, and the resulting small matrix is processed with a few
vectorized operations. The UDFs are marked nondeterministic only to stop the optimizer from
re-evaluating them for each filter on their result.
"""

import sys
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# Pickle this module by value so that it does not need to be installed on the executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# For independent normal noise, sigma is this factor times the mean absolute successive difference.
_SIGMA_PER_MEAN_CHANGE = 0.886


@dataclass(frozen=True)
class ChangepointTest:
    """Pairwise changepoint test and its detection thresholds.

    Differencing two series removes their common signal, so a shift detected against most partners
    is attributed to the target series.

    For each partner, the shift is the change in mean difference between up to ``window`` values
    before and after a candidate time, with at least ``min_each_side`` on each side. A changepoint
    requires results from ``min_partners`` partners, with a median shift of at least ``min_shift``
    and a median score of at least ``min_score`` standard errors, both in absolute value.
    ``least_sigma`` is a lower bound on the noise estimate.
    """

    window: int = 120
    min_each_side: int = 18
    min_partners: int = 3
    min_shift: float = 0.5
    min_score: float = 4.0
    least_sigma: float = 0.05

    def steps(self, series: Column, partners: Column) -> Column:
        """Return the changepoints of ``series``, each a level change of ``shift`` from time ``at``.

        Returns null rather than an empty array if no time has enough partner data to be tested.
        """
        changepoint_type = pa.struct(
            {"at": pa.int64(), "shift": pa.float64(), "score": pa.float64()}
        )

        @arrow_udf("array<struct<at: bigint, shift: double, score: double>>")
        def detect_changepoints(
            series_batch: pa.Array, partners_batch: pa.Array
        ) -> pa.Array:
            changepoints = [
                self._find(*_align_series(*pair))
                for pair in zip(series_batch, partners_batch)
            ]
            return pa.array(changepoints, pa.list_(changepoint_type))

        return detect_changepoints.asNondeterministic()(series, partners)

    def _find(
        self, times: np.ndarray, values: np.ndarray, partner_values: np.ndarray
    ) -> list[tuple] | None:
        """Repeatedly detect the strongest changepoint and subtract its shift, which may mask others."""
        times = times[~np.isnan(values)]
        differences = (values - partner_values)[:, ~np.isnan(values)]
        is_candidate = np.ones(len(times), dtype=bool)
        changepoints = []
        while is_candidate.any():
            shift, score = self._measure(differences)
            if np.isnan(score).all():
                break
            score[
                np.isnan(score) | ~is_candidate | (np.abs(shift) < self.min_shift)
            ] = 0
            best_idx = int(score.argmax())
            if score[best_idx] < self.min_score:
                return changepoints
            changepoints.append((times[best_idx], shift[best_idx], score[best_idx]))
            differences[:, best_idx:] -= shift[best_idx]
            is_candidate[
                max(best_idx - self.min_each_side, 0) : best_idx + self.min_each_side
            ] = False
        return changepoints or None

    def _measure(self, differences: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the median shift and absolute median score per time, or NaN with too few partners.

        The median can reach ``min_score`` only if at least half of the partners do. That is rare,
        so both results are set to 0 at all other times to avoid sorting.
        """
        is_valid = ~np.isnan(differences)
        count_before, count_after = _window_sums(is_valid, self.window)
        sum_before, sum_after = _window_sums(
            np.where(is_valid, differences, 0), self.window
        )
        has_too_few_values = np.minimum(count_before, count_after) < self.min_each_side
        count_before[has_too_few_values] = count_after[has_too_few_values] = np.nan

        mean_abs_change = _row_means(np.abs(np.diff(differences)))
        sigma = np.maximum(mean_abs_change * _SIGMA_PER_MEAN_CHANGE, self.least_sigma)
        shift = sum_after / count_after - sum_before / count_before
        score = shift / (sigma[:, None] * np.sqrt(1 / count_before + 1 / count_after))

        num_valid = (~np.isnan(score)).sum(0)
        num_significant = (np.abs(score) >= self.min_score).sum(0)
        medians = np.zeros((2, len(num_valid)))
        medians[:, num_valid < max(self.min_partners, 1)] = np.nan
        if (
            needs_median := (2 * num_significant >= num_valid)
            & (num_valid >= self.min_partners)
        ).any():
            for median, values in zip(medians, (shift, score)):
                median[needs_median] = _column_medians(
                    values[:, needs_median], self.min_partners
                )
        return medians[0], np.abs(medians[1])


def estimate_from_partners(
    times: Column, series: Column, partners: Column, min_partners: int
) -> Column:
    """Impute ``series`` at each of ``times``, returning an array of ``at, value, partners``.

    ``value`` is the median of the partner values at that time, each adjusted by the partner's mean
    offset from the series. It is null if fewer than ``min_partners`` have a value.
    """
    estimate_type = pa.struct(
        {"at": pa.int64(), "value": pa.float64(), "partners": pa.int32()}
    )

    def impute_series(
        target_times: pa.ListScalar,
        target: pa.StructScalar,
        partner_list: pa.ListScalar,
    ) -> list[tuple]:
        _, values, partner_values = _align_series(target, partner_list)
        sorted_times = np.sort(target_times.values.to_numpy())
        estimates = (
            _lookup_partner_values(sorted_times, partner_list)
            + _row_means(values - partner_values)[:, None]
        )
        return list(
            zip(
                sorted_times,
                _column_medians(estimates, min_partners),
                (~np.isnan(estimates)).sum(axis=0),
            )
        )

    @arrow_udf("array<struct<at: bigint, value: double, partners: int>>")
    def impute_batch(
        times_batch: pa.Array, series_batch: pa.Array, partners_batch: pa.Array
    ) -> pa.Array:
        return pa.array(
            list(map(impute_series, times_batch, series_batch, partners_batch)),
            pa.list_(estimate_type),
            from_pandas=True,
        )

    return impute_batch.asNondeterministic()(times, series, partners)


def _align_series(
    series: pa.StructScalar, partners: pa.ListScalar
) -> tuple[np.ndarray, ...]:
    """Return a series' times and values, and a matrix of partner values aligned to those times."""
    times, values = _unpack_series(series["starts"].values, series["values"].values)
    return times, values, _lookup_partner_values(times, partners)


def _unpack_series(starts: pa.Array, values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Expand a packed series into arrays of times and values, converting nulls to NaN."""
    block_offsets = np.arange(len(values) // max(len(starts), 1))
    return (starts.to_numpy()[:, None] + block_offsets).ravel(), values.to_numpy(
        zero_copy_only=False
    )


def _lookup_partner_values(times: np.ndarray, partners: pa.ListScalar) -> np.ndarray:
    """Return one row per partner with its values at the ascending ``times``, or NaN where missing."""
    start_lists, value_lists = partners.values.flatten()
    partner_times, partner_values = _unpack_series(
        start_lists.flatten(), value_lists.flatten()
    )

    rows = value_lists.value_parent_indices().to_numpy()
    columns = times.searchsorted(partner_times)
    is_matched = times.searchsorted(partner_times, side="right") > columns
    aligned_values = np.full((len(partners), len(times)), np.nan)
    aligned_values[rows[is_matched], columns[is_matched]] = partner_values[is_matched]
    return aligned_values


def _row_means(values: np.ndarray) -> np.ndarray:
    """Return the mean of each row's non-NaN values, or NaN if it has none."""
    num_valid = (~np.isnan(values)).sum(axis=1)
    return np.nansum(values, axis=1) / np.where(num_valid, num_valid, np.nan)


def _window_sums(values: np.ndarray, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the trailing and leading rolling sums of ``window`` values along each row.

    The current position is included only in the leading sum.
    """
    last_idx = window + values.shape[1]
    prefix_sums = np.zeros((len(values), last_idx + window))
    prefix_sums[:, window + 1 : last_idx + 1] = values.cumsum(axis=1)
    prefix_sums[:, last_idx + 1 :] = prefix_sums[:, last_idx, None]
    sums = prefix_sums[:, window:] - prefix_sums[:, :-window]
    return sums[:, :-window].copy(), sums[:, window:]


def _column_medians(values: np.ndarray, min_valid: int) -> np.ndarray:
    """Return the median of each column's non-NaN values, or NaN with fewer than ``min_valid``."""
    sorted_values = np.sort(values, axis=0)
    num_valid = (~np.isnan(values)).sum(axis=0)
    middle_values = np.take_along_axis(
        sorted_values, np.array([(num_valid - 1) // 2, num_valid // 2]), axis=0
    )
    return np.where(num_valid >= min_valid, middle_values.mean(axis=0), np.nan)
