"""End-to-end batch jobs. Each job takes a session and the folder holding the input tables
(plus job parameters) and returns its result as a DataFrame; jobs that also write files or
tables do so under the shared folder named by ``spark.checkpoint.dir`` unless told otherwise."""

from importlib import resources


# First line of a SQL file whose result holds arrays with an open element order: it states the
# rows only when arrays are compared as multisets.
UNORDERED_MARK = "-- element order open"


def reference_sql(exact_only: bool = False) -> dict[str, str]:
    """SQL, runnable by DuckDB over the tables registered as views under their names, stating
    what each job returns; one ``sql/<job>.sql`` file per job whose result SQL can state.

    ``exact_only`` leaves out the files whose arrays have an open element order.
    """
    folder = resources.files(__package__) / "sql"
    found = {}
    for entry in sorted(folder.iterdir(), key=lambda e: e.name):
        if entry.name.endswith(".sql"):
            text = entry.read_text(encoding="utf-8")
            if not (exact_only and text.startswith(UNORDERED_MARK)):
                found[entry.name[:-4]] = text
    return found
