"""Application users, roles, modules and module grants.

Users are provisioned from ERP accounts that have an employee and no end date.
Grants give a user read and/or write access to a module; only 'Y' permits. All
lookups are joins over whole tables - a lookup for one user is a ``where`` on
the same plan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from lumenline.operators.pairs import missing_pairs

USER_COLUMNS = ["user_id", "user_name", "email", "full_name", "active_flag", "role_id"]
# The one account id that starts active when users are provisioned.
FIRST_ACTIVE_USER = 0


def users_with_roles(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Users with their optional role, by user name."""
    return (users.join(roles.select("role_id", "role_name"), "role_id", "left")
            .select("user_id", "user_name", "email", "full_name", "active_flag", "role_id", "role_name")
            .orderBy(F.col("user_name").asc_nulls_last(), "user_id"))


def match_users(requests: DataFrame, users: DataFrame) -> DataFrame:
    """Each requested text with the users whose name or e-mail equals it ignoring case."""
    keyed = users.select("user_id", "user_name", "email",
                         F.explode(F.array_distinct(F.array(F.upper("user_name"), F.upper("email")))).alias("_key"))
    return (requests.withColumn("_key", F.upper("text"))
            .join(keyed.where(F.col("_key").isNotNull()), "_key")
            .select("text", "user_id", "user_name", "email"))


def role_members(users: DataFrame, roles: DataFrame) -> DataFrame:
    """Users who have a role, with that role."""
    return (roles.select("role_id", "role_name").join(users, "role_id")
            .select("role_id", "role_name", "user_id", "user_name"))


def access_matrix(grants: DataFrame, users: DataFrame, modules: DataFrame) -> DataFrame:
    """Every grant with its user and module, by module name."""
    return (grants.join(users.select("user_id", "user_name"), "user_id")
            .join(modules.select("module_id", "module_name"), "module_id")
            .select("access_id", "user_id", "user_name", "module_id", "module_name", "read_access", "write_access")
            .orderBy(F.col("module_name").asc_nulls_last(), "access_id"))


def user_grants(grants: DataFrame, requested_users: DataFrame, modules: DataFrame) -> DataFrame:
    """Grants held by the requested users, with the module name."""
    return (grants.join(requested_users.select("user_id").distinct(), "user_id", "left_semi")
            .join(modules.select("module_id", "module_name"), "module_id")
            .select("user_id", "access_id", "module_id", "module_name", "read_access", "write_access"))


def access_check(requests: DataFrame, grants: DataFrame, modules: DataFrame) -> DataFrame:
    """Read and write permission for (user, module name) pairs; a missing grant or a NULL flag denies.

    Several grant rows for one pair permit when any of them does.
    """
    flags = (grants.join(modules.select("module_id", "module_name"), "module_id")
             .groupBy("user_id", "module_name")
             .agg(F.bool_or(F.col("read_access").eqNullSafe("Y")).alias("_read"),
                  F.bool_or(F.col("write_access").eqNullSafe("Y")).alias("_write")))
    return (requests.join(flags, ["user_id", "module_name"], "left")
            .select("user_id", "module_name", F.coalesce("_read", F.lit(False)).alias("can_read"),
                    F.coalesce("_write", F.lit(False)).alias("can_write")))


def modules_lacking(users: DataFrame, modules: DataFrame, grants: DataFrame) -> DataFrame:
    """For each user, the modules with no grant row at all, whatever its flags."""
    return missing_pairs(users, modules.select("module_id", "module_name"), grants, "user_id", "module_id")
