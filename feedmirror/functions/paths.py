"""File name templates and object storage paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedmirror.functions.columns import ColumnOrName, bind_once
from feedmirror.functions.text import cleaned, null_if_empty, trimmed


def rendered(template: ColumnOrName, audit_id: Column, run_guid: Column) -> Column:
    """Substitute the ``{audit_id}`` and ``{guid}`` placeholders, leaving any other braces unchanged."""
    with_audit_id = F.replace(template, F.lit("{audit_id}"), audit_id.cast("string"))
    return F.replace(with_audit_id, F.lit("{guid}"), run_guid)


def join_path(directory: ColumnOrName, name: Column) -> Column:
    """Append ``name`` to an optional, manually entered directory, stripping its outer whitespace and slashes."""
    clean_dir = null_if_empty(F.btrim(trimmed(directory), F.lit("/")))
    return F.concat(F.coalesce(F.concat(clean_dir, F.lit("/")), F.lit("")), name)


def blob_path(container: ColumnOrName, directory: ColumnOrName, name: Column) -> Column:
    """Build ``container/directory/name``. Returns null if the container or name is missing."""
    return F.concat(
        cleaned(container),
        F.lit("/"),
        join_path(directory, F.regexp_replace(name, "^/+", "")),
    )


def enclosing_folders(path: ColumnOrName) -> Column:
    """Return all parent directories of a path: ``a/b/c`` gives ``a/`` and ``a/b/``.

    Exploding the result turns a prefix match into an equi-join.
    """

    def build_prefixes(parts: Column) -> Column:
        return F.transform(
            F.slice(parts, 1, F.size(parts) - 1),
            lambda _, depth: F.concat(
                F.array_join(F.slice(parts, 1, depth + 1), "/"), F.lit("/")
            ),
        )

    return bind_once(F.split(path, "/"), build_prefixes)
