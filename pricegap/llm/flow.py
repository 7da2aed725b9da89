"""Allocate token quotas across documents shared by several sources, and select whole documents to meet them."""

from collections import defaultdict, deque
from collections.abc import Hashable, Mapping, Sequence

Pattern = tuple[Hashable, ...]

# The repetition cost is piecewise linear, with this many segments per epoch over a pattern.
STEPS_PER_EPOCH = 8


def solve_min_cost_flow(
    sizes: Mapping[Pattern, int], quotas: Mapping[Hashable, int], max_epochs: int
) -> dict[Pattern, dict]:
    """Return the number of tokens each pattern supplies to each of its sources, as a min-cost max-flow.

    A pattern of ``size`` tokens can supply up to ``size * max_epochs``, and supplying ``x`` costs ``x**2 / size``. This
    convex cost is modeled as parallel arcs of increasing cost into the pattern; all other arcs cost nothing. Any
    augmenting path from the cheapest unsaturated arc is therefore a shortest path, so the successive shortest path
    algorithm can proceed one cost segment at a time.
    """
    flows = {pattern: dict.fromkeys(pattern, 0) for pattern in sizes}
    suppliers = defaultdict(list)
    for pattern in sizes:
        for source in pattern:
            suppliers[source].append(pattern)
    unmet_demand, pruned = dict(quotas), set()

    def augment(start: Pattern, capacity: int) -> int:
        """Push up to ``capacity`` tokens to a source with unmet demand, rerouting other patterns' flow as needed."""
        predecessors = {source: (start, ()) for source in start if source not in pruned}
        queue = deque(predecessors)
        while queue and not unmet_demand[queue[0]]:
            source = queue.popleft()
            for pattern in (
                supplier for supplier in suppliers[source] if flows[supplier][source]
            ):
                unvisited = [
                    neighbor
                    for neighbor in pattern
                    if neighbor not in predecessors and neighbor not in pruned
                ]
                predecessors.update(dict.fromkeys(unvisited, (pattern, (source,))))
                queue.extend(unvisited)
        if not queue:
            pruned.update(predecessors)
            return 0
        end = source = queue[0]
        path = []
        while predecessors[source][1]:
            pattern, (previous,) = predecessors[source]
            path.append((pattern, previous, source))
            source = previous
        amount = min(
            capacity,
            unmet_demand[end],
            *(flows[pattern][old_source] for pattern, old_source, _ in path),
        )
        flows[start][source] += amount
        unmet_demand[end] -= amount
        for pattern, old_source, new_source in path:
            flows[pattern][old_source] -= amount
            flows[pattern][new_source] += amount
        return amount

    for step in range(1, max_epochs * STEPS_PER_EPOCH + 1):
        for pattern, size in sizes.items():
            capacity = size * step // STEPS_PER_EPOCH - sum(flows[pattern].values())
            while capacity and (pushed := augment(pattern, capacity)):
                capacity -= pushed
    return flows


def find_closest_subset_sum(
    sizes: Sequence[int], target: int, resolution: int = 1 << 16
) -> list[int]:
    """Return the indices of the subset of ``sizes`` whose sum is closest to ``target``, preferring earlier items.

    Sizes must be positive. Reachable sums are tracked in an integer bitset. To bound its length, sizes are rounded to
    units of about ``target / resolution``.
    """
    unit = target // resolution + 1
    scaled_sizes = [max(round(size / unit), 1) for size in sizes]
    scaled_target = round(target / unit)
    reachable = [1]
    for scaled_size in scaled_sizes:
        if (sums := reachable[-1]) >> scaled_target & 1:
            break
        reachable.append(
            sums
            if scaled_size > 2 * scaled_target
            else (sums | sums << scaled_size) & (2 << 2 * scaled_target) - 1
        )
    best_below = (reachable[-1] & (2 << scaled_target) - 1).bit_length() - 1
    sums_above = reachable[-1] >> scaled_target
    overshoot = (sums_above & -sums_above).bit_length() - 1
    remaining = (
        scaled_target + overshoot
        if sums_above and overshoot < scaled_target - best_below
        else best_below
    )
    selected = []
    for i in reversed(range(len(reachable) - 1)):
        if not reachable[i] >> remaining & 1:
            remaining -= scaled_sizes[i]
            selected.append(i)
    return selected[::-1]
