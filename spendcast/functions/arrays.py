"""Expressions for sequences stored as arrays. All run in subquadratic time in the array length."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Evaluate each binding once per row and expose it by name to later bindings and to ``body``.

    An expression inside a lambda is re-evaluated for every element, so bind arrays to names first.
    """
    for name, expr in reversed(bindings.items()):
        body = f"transform(array({expr}), {name} -> {body})[0]"
    return body


def prefix_scan(numbers: str, step: str = "carried + number") -> str:
    """Return the running accumulator of a fold over ``numbers``: the initial 0, then its value after each element.

    ``step`` combines the accumulator ``carried`` with ``number`` and must be associative, like a sum or a maximum.
    Appending copies the array, so the scan runs in blocks of about sqrt(n) elements.
    """

    def scan(values: str, initial: str) -> str:
        next_state = let(step, carried="element_at(states, -1)")
        return f"aggregate({values}, array({initial}), (states, number) -> array_append(states, {next_state}))"

    block_scan = f"slice({scan('stretch', 'openings[stretch_no]')}, 2, size(stretch))"
    return let(
        f"concat(array(0L), flatten(transform(stretches, (stretch, stretch_no) -> {block_scan})))",
        folded=numbers,
        width="int(sqrt(size(folded))) + 1",
        stretches="transform(sequence(0, size(folded), width), skipped -> slice(folded, skipped + 1, width))",
        openings=scan(
            f"transform(stretches, stretch -> aggregate(stretch, 0L, (carried, number) -> {step}))",
            "0L",
        ),
    )


def cumulative_counts(numbers: str, last: str) -> str:
    """For each integer from the first of the ascending ``numbers`` to ``last``, count the elements at or below it."""
    next_number = f"coalesce(get({numbers}, place + 1), {last} + 1)"
    return f"flatten(transform({numbers}, (number, place) -> array_repeat(place + 1, {next_number} - number)))"


def sum_by_period(
    periods: str, values: str, value_type: str, last_period: str | None = None
) -> str:
    """Sum ``values`` grouped by their ascending integer ``periods``.

    The result has one element per period from the first to ``last_period``, with gaps filled with 0.
    """
    zero = f"CAST(0 AS {value_type})"
    start = "coalesce(get(stops, period - 1), 0)"
    add_term = f"(sum, term) -> CAST(sum + terms[term] AS {value_type})"
    period_total = f"""CASE stop - {start} WHEN 0 THEN {zero} WHEN 1 THEN terms[stop - 1]
        ELSE aggregate(sequence({start}, stop - 1), {zero}, {add_term}) END"""
    return let(
        f"transform(stops, (stop, period) -> {period_total})",
        terms=values,
        stops=let(
            cumulative_counts("numbers", last_period or "array_max(numbers)"),
            numbers=periods,
        ),
    )


def count_dates_up_to(dates: str, cutoff_date: str) -> str:
    """Count the dates on or before ``cutoff_date``."""
    return f"size(filter({dates}, each_date -> each_date <= {cutoff_date}))"
