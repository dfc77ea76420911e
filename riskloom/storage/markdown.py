"""Human-readable Markdown rendering of JSON reports."""

from collections.abc import Iterator, Mapping, Sequence


def to_markdown(title: str, report: Mapping) -> str:
    """Render a report, with nested dictionaries as sections, lists of records as tables and other values as bullets."""
    return "\n\n".join(_render_blocks(title, report, depth=1)) + "\n"


def _render_blocks(
    title: str, content: Mapping | Sequence[Mapping], depth: int
) -> Iterator[str]:
    yield f"{'#' * depth} {title.replace('_', ' ').capitalize()}"
    if not isinstance(content, Mapping):
        yield table(content)
        return
    if bullets := [
        f"- {name}: {_cell(value)}"
        for name, value in content.items()
        if not _is_section(value)
    ]:
        yield "\n".join(bullets)
    for name, value in content.items():
        if _is_section(value):
            yield from _render_blocks(name, value, depth + 1)


def _is_section(value: object) -> bool:
    return isinstance(value[0] if isinstance(value, list) and value else value, Mapping)


def table(records: Sequence[Mapping]) -> str:
    """Render a Markdown table with one row per record and one column per distinct key."""
    columns = list(dict.fromkeys(name for record in records for name in record))
    rows = [[_cell(record.get(name)) for name in columns] for record in records]
    return "\n".join(
        f"| {' | '.join(cells)} |" for cells in [columns, ["---"] * len(columns), *rows]
    )


def _cell(value: object) -> str:
    if isinstance(value, list):
        return ", ".join(map(_cell, value))
    if isinstance(value, float):
        return f"{value:.6g}"
    return "" if value is None else " ".join(str(value).split()).replace("|", r"\|")
