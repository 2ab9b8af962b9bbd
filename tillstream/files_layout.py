"""Where a streaming run keeps its outputs under its work folder."""

from __future__ import annotations

from tillstream.session import join_path


def table_dir(work_dir: str, table: str) -> str:
    """Folder of a table that a run appends to (``batch_id=N`` inside)."""
    return join_path(work_dir, "tables", table)


def late_dir(work_dir: str) -> str:
    return join_path(work_dir, "late")
