"""SQL expression builders that run in near-linear time on very large arrays."""


def let(name: str, value: str, body: str) -> str:
    """Bind ``value`` to ``name`` in ``body`` so it is evaluated once, even inside lambdas."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(array_expr: str, combine_template: str) -> str:
    """Build SQL for an inclusive prefix scan of an array, computed in O(log n) passes.

    ``combine_template`` is a format string with two placeholders, such as ``{} + {}``.
    """
    combine_expr = combine_template.format(
        "partial[place - shiftleft(1, level)]", "own"
    )
    scan_expr = f"""aggregate(
        sequence(0, length(bin(size(scanned))) - 1),
        scanned,
        (partial, level) -> transform(
            partial, (own, place) -> IF(place < shiftleft(1, level), own, {combine_expr})))"""
    return let("scanned", array_expr, scan_expr)
