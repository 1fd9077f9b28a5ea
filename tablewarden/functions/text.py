"""Column functions for masking values and deriving names from user names, values and paths."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def pseudonym(text: Column) -> Column:
    """Return the hex SHA-1 of the UTF-8 bytes. The hash is deterministic, so masked columns work as join keys."""
    return F.sha1(text)


def home_folder_user(entry_name: Column) -> Column:
    """Return the owner of a home folder: the lowercased folder name without its trailing slash."""
    return F.lower(F.left(entry_name, F.length(entry_name) - 1))


def sanitize_identifier(text: Column) -> Column:
    """Replace each run of characters other than letters, digits and underscores with a single `_`."""
    return F.regexp_replace(text, r"[^\p{L}\p{N}_]+", "_")


def user_identifier(user_name: Column) -> Column:
    """Strip the email domain from a user name and sanitize the rest. A leading `@` is not a domain separator."""
    return sanitize_identifier(F.regexp_replace(user_name, r"(?s)(?<=.)@[^@]*\z", ""))


def safe_partition_value(value: Column) -> Column:
    """Convert a string to a safe partition directory name. Simple values are unchanged; all others are hashed.

    Spark writes empty strings and its own null marker to the null partition, and file systems reject or alter
    long or unusual names.
    """
    return F.when(value.rlike(r"\A(?!_)[\w-]{1,64}\z"), value).otherwise(
        F.concat(F.lit("~"), F.sha1(value))
    )


def as_folder(url: Column) -> Column:
    """Ensure a URL has a trailing slash so it can't prefix-match a sibling path. Return null for an empty URL."""
    return F.when(url.endswith("/"), url).when(url != "", F.concat(url, F.lit("/")))


def parent_folder(path: Column) -> Column:
    """Return the path up to and including its last slash, or an empty string if it has none."""
    return F.left(path, F.length(path) - F.length(F.substring_index(path, "/", -1)))


def is_user(principal: Column) -> Column:
    """Check whether a principal is a user rather than a group. User names are email addresses."""
    return principal.contains("@")
