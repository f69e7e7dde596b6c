"""Jobs and named queries: each public function takes (spark, source_dir, ...parameters),
reads the tables it needs from the Parquet folder and returns a DataFrame."""

from pathlib import Path

_HERE = Path(__file__).parent


def sql_text(name: str) -> str:
    """The DuckDB statement kept beside a query as an independent statement of its result."""
    return (_HERE / f"{name}.sql").read_text()


def sql_names() -> list[str]:
    return sorted(p.stem for p in _HERE.glob("*.sql"))
