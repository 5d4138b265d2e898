"""SQL statements (DuckDB dialect) that state what each query returns.

Each `<name>.sql` file lies beside the plan module of the query it describes and
reads the extracts as tables of the same names.  A statement may name another
with `{{other}}`, which is replaced by that statement in parentheses.  They are
written in max-and-join-back form, independently of the DataFrame plans, and
the tests compare the two.
"""

from __future__ import annotations

import re
from importlib import resources

PACKAGES = ("kintrace.sources", "kintrace.plans", "kintrace.streaming")


def _files() -> dict[str, object]:
    out = {}
    for pkg in PACKAGES:
        for f in resources.files(pkg).iterdir():
            if f.name.endswith(".sql"):
                out[f.name[:-4]] = f
    return out


def names() -> list[str]:
    return sorted(_files())


def statement(name: str) -> str:
    text = _files()[name].read_text(encoding="utf-8")
    return re.sub(r"\{\{(\w+)\}\}", lambda m: "(" + statement(m.group(1)).rstrip().rstrip(";") + ")", text).strip()
