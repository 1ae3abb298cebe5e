"""Exponentially decaying sums over entire series, computed in parallel without a Python loop."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, coalesce, collect_list, lit, pmod

from perplake.operators.scans import RunningAggregate, scan

_MAX_BLOCK_STEPS = 1024
_MAX_GROWTH = 1e100


def decayed_sums(
    df: DataFrame,
    keys: Sequence[str],
    step_col: str,
    terms: Mapping[str, tuple[Column, float]],
    *,
    inclusive: bool = True,
) -> DataFrame:
    """Compute ``s[n] = decay * s[n - 1] + term[n]`` with ``s[0] = 0`` for each (term, decay).

    ``step_col`` must number each key's rows consecutively from 1. Each row gets ``s[n]``, or
    ``s[n - 1]`` if ``inclusive`` is false. Dividing the i-th term of a block by ``decay ** i``
    turns the recurrence into a running sum. Block size is capped so the quotients do not overflow.
    """
    decays = [decay for _, decay in terms.values()]
    if not all(0 < decay < 1 for decay in decays):
        raise ValueError(f"decays must lie strictly between 0 and 1, got {decays}")
    block_size = max(
        1, min(_MAX_BLOCK_STEPS, int(math.log(_MAX_GROWTH, 1 / min(decays))))
    )

    offset = pmod(F.col(step_col) - 1, lit(block_size)) + 1
    scaled = {
        name: _scaled_sum(term / F.pow(lit(decay), offset), decay**block_size)
        for name, (term, decay) in terms.items()
    }
    sums = scan(
        df,
        keys,
        [step_col],
        scaled,
        block=F.col(step_col) - offset,
        inclusive=inclusive,
    )
    exponent = offset if inclusive else offset - 1
    return sums.withColumns(
        {
            name: coalesce(name, lit(0.0)) * F.pow(lit(decay), exponent)
            for name, (_, decay) in terms.items()
        }
    )


def _scaled_sum(scaled_term: Column, block_decay: float) -> RunningAggregate:
    # The weights of blocks beyond this lookback underflow double precision.
    lookback = math.ceil(math.log(math.ulp(0.0), block_decay))

    def compute_seed(block_sum: Column, block_window: WindowSpec) -> Column:
        previous_sums = collect_list(block_sum).over(
            block_window.rowsBetween(-lookback, -1)
        )
        return aggregate(
            previous_sums, lit(0.0), lambda acc, x: (acc + x) * block_decay
        )

    return RunningAggregate(
        scaled_term, F.sum, lambda col, _sort_key: F.sum(col), compute_seed
    )
