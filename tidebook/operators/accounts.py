"""Transformations for accounts and their owner and delegate wallets."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidebook.functions.labels import null_if_placeholder
from tidebook.plans.graphs import connected_components
from tidebook.plans.joins import lookup_join
from tidebook.plans.staging import materialize


def account_directory(accounts: DataFrame) -> DataFrame:
    """Return each account with its signer, delegate (if any) and name. Empty strings are converted to null."""
    with_signers = accounts.withColumns(
        {"signer": F.col("owner"), "delegate": null_if_placeholder("delegate")}
    )
    directory = with_signers.select(
        "account", "signer", "delegate", "advanced_orders", "account_name"
    )
    return directory.select(
        *(F.nullif(column, F.lit("")).alias(column) for column in directory.columns)
    )


def deposits(transfers: DataFrame) -> DataFrame:
    """Filter transfers to deposits."""
    return transfers.filter(F.col("side") == "Deposit")


def filter_accounts_by_owner(accounts: DataFrame, wallets: DataFrame) -> DataFrame:
    """Return the accounts whose owner is in the `owner` column of `wallets`. Duplicate wallets are ignored."""
    return lookup_join(
        accounts.select("owner", "account"),
        wallets.select("owner").distinct(),
        ["owner"],
        "inner",
    )


def find_linked_account_groups(accounts: DataFrame) -> DataFrame:
    """Group accounts transitively linked by shared owner or delegate wallets. The smallest account is the group id.

    Connected components are computed with wallets as nodes and delegations as edges, so a wallet with very many
    accounts is still a single node and account pairs are never generated.
    """
    edges = accounts.select(
        "account",
        null_if_placeholder("owner").alias("src"),
        null_if_placeholder("delegate").alias("dst"),
    )
    members = lookup_join(
        edges.select("account", F.coalesce("src", "dst").alias("node")),
        connected_components(edges),
        ["node"],
    )
    # An account whose wallets are both null or placeholders forms a singleton group.
    singleton_key = F.when(F.isnull("node"), F.col("account"))
    group_key = F.struct(
        F.coalesce("component", "node").alias("wallet"), singleton_key.alias("lone")
    )
    members = materialize(members.select("account", group_key.alias("group")))
    groups = members.groupBy("group").agg(
        F.min("account").alias("group_account"), F.count("*").alias("group_size")
    )
    return lookup_join(members, groups, ["group"], "inner").drop("group")
