"""Load the DuckDB reference queries stored alongside the jobs to verify them independently.

``<job>.sql`` computes a job's expected result from views named after the input tables. It may use
the common table expressions (CTEs) in ``cleaned_inputs.sql``.
"""

from importlib.resources import files


def prepend_ctes(query: str) -> str:
    """Prepend the shared CTEs to make a query self-contained."""
    shared_ctes = (
        files(__package__).joinpath("cleaned_inputs.sql").read_text(encoding="utf-8")
    )
    return f"{shared_ctes}SELECT * FROM (\n{query})"


def build_statements() -> dict[str, str]:
    """Return the full SQL statement of every job that has one, keyed by job name."""
    job_dirs = (entry for entry in files(__package__).iterdir() if entry.is_dir())
    return {
        entry.name.removesuffix(".sql"): prepend_ctes(entry.read_text(encoding="utf-8"))
        for job_dir in job_dirs
        for entry in job_dir.iterdir()
        if entry.name.endswith(".sql")
    }
