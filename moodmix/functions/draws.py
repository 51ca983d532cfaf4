"""Random draws that depend only on a seed and on the row, so a retried task draws the same."""

from pyspark.sql import Column
from pyspark.sql.functions import expr, xxhash64


def random_sort_key(seed: int, *columns: Column | str) -> Column:
    """A number that puts rows in a uniformly random order when they are sorted by it."""
    return xxhash64(expr(f"{int(seed)}L"), *columns)


def sample_indices(pool_size: str, count: int, seed: int, draw_id: str) -> Column:
    """Up to ``count`` different places of a non-empty pool, from 0, in uniformly random order.

    The draw happens inside the row, so it needs no shuffle. It rolls a few more places than it
    needs and skips the repeats, which costs the same for any size of pool. Only if too few are
    left, as happens with small pools, is the whole pool shuffled instead. Both ways are uniform.
    """
    count = int(count)

    def roll(turn: str) -> str:
        return f"xxhash64({int(seed)}L, {draw_id}, {turn})"

    turns = f"sequence(1, {count + count // 2 + 1})"
    rolled = f"array_distinct(transform({turns}, turn -> int(pmod({roll('turn')}, {pool_size}))))"
    ticket = f"named_struct('ticket', {roll('-entry')}, 'place', entry)"
    shuffled = (
        f"sort_array(transform(sequence(0, {pool_size} - 1), entry -> {ticket})).place"
    )
    enough = f"get(filter(array({rolled}), places -> size(places) >= {count}), 0)"
    return expr(f"slice(coalesce({enough}, {shuffled}), 1, {count})")
