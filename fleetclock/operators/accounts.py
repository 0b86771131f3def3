"""Erasing account names from nested log records."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Where each log keeps the account: the top-level column and the field inside it.
ACCOUNT_FIELDS = {
    "audit_log": ("protopayload_auditlog", "authenticationInfo.principalEmail"),
    "activity_log": ("jsonPayload", "actor.user"),
}
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def account(log: str) -> Column:
    """The account column of a log."""
    return F.col(".".join(ACCOUNT_FIELDS[log]))


def erased(records: DataFrame, log: str, names: Iterable[str], replacement: str) -> DataFrame:
    """Records of ``log`` with the listed accounts replaced; every other field stays.

    Outer spaces and the case of ASCII letters do not matter.
    """
    column, field = ACCOUNT_FIELDS[log]
    wanted = {name.strip(" ").translate(str.maketrans(_UPPER, _LOWER)) for name in names}
    listed = F.translate(F.trim(account(log)), _UPPER, _LOWER).isin(*wanted) if wanted else F.lit(False)
    return records.withColumn(column, F.when(listed, F.col(column).withField(field, F.lit(replacement))).otherwise(F.col(column)))
