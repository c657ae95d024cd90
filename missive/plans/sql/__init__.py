"""DuckDB reference SQL for the jobs, one file per job.

Each ``<job>.sql`` states what the job of the same name returns, over
views named after the tables (``mail_archive``, ``text_lines``, ...).  The
files are used to test the Spark plans against an independent engine.
``:stop_words`` stands for the stop-word list and is filled in by ``load``.
"""

from __future__ import annotations

import re
from pathlib import Path

from missive.functions.stop_words import STOP_WORDS

_HERE = Path(__file__).parent
# Batch jobs keep their SQL here; streaming jobs keep the SQL of their final
# result beside the streaming code.
_FOLDERS = (_HERE, _HERE.parent.parent / "streaming" / "sql")


def _stop_word_list() -> str:
    return "[" + ", ".join(f"'{w}'" for w in STOP_WORDS) + "]"


def load(name: str) -> str:
    """The reference SQL of one job, ready to run."""
    for folder in _FOLDERS:
        path = folder / f"{name}.sql"
        if path.exists():
            sql = path.read_text().replace(":stop_words", _stop_word_list())
            # :sql(name) stands for the SQL of another job.
            return re.sub(r":sql\((\w+)\)", lambda found: load(found[1]), sql)
    raise KeyError(name)


def names() -> list[str]:
    return sorted(p.stem for folder in _FOLDERS for p in folder.glob("*.sql"))


def load_all() -> dict[str, str]:
    return {name: load(name) for name in names()}
