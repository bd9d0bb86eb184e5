"""What debtors and customers owe, and one record per person."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arflow.functions.amounts import parse_amount
from arflow.functions.dates import with_date
from arflow.functions.phones import with_clean_phone


def debtor_balances(valid: DataFrame, as_of: dt.date) -> DataFrame:
    """Per clean phone: invoices, sums owed, overdue and credited, and the oldest due date.

    ``valid`` holds valid receivable rows. Amounts that are no numbers count as
    ``unpriced``; negative amounts are credits. The name is that of the phone's
    first row. All sums combine before the shuffle, so a phone shared by many
    rows costs one partial row a task.
    """
    rows = with_clean_phone(with_date(valid, "Vencimento", "due", as_of), "Telefone").withColumn(
        "amount", parse_amount(F.col("Valor")))
    amount = F.col("amount")

    def total(which: Column, value: Column = amount) -> Column:
        return F.coalesce(F.sum(F.when(which, value)), F.lit(0.0))

    return rows.groupBy("telefone").agg(
        F.min(F.struct("row_id", "Nome"))["Nome"].alias("nome"),
        F.count(F.lit(1)).alias("invoices"),
        F.count_if(amount.isNull()).alias("unpriced"),
        total(amount > 0).alias("owed"),
        total((amount > 0) & (F.col("due") < F.lit(as_of))).alias("overdue"),
        total(amount < 0, -amount).alias("credits"),
        F.min("due").alias("oldest_due"))


def phone_facts(balances: DataFrame, crm_data: DataFrame, contacts: DataFrame, logs: DataFrame,
                as_of: dt.date) -> DataFrame:
    """One row per clean phone with its debts, funnel status, last purchase and logged actions.

    The four sources are stacked and aggregated once, which takes one shuffle
    instead of a join for each. ``contacts`` holds valid contact rows.
    """
    purchases = with_date(with_clean_phone(contacts, "telefone_raw"), "ULTCOMPRA", "last_purchase", as_of)
    parts = [balances.select("telefone", "invoices", "owed", "overdue"),
             crm_data.select("telefone", "status_crm"),
             purchases.select("telefone", "last_purchase"),
             logs.select(F.col("client_phone").alias("telefone"), F.lit(1).cast("bigint").alias("actions"),
                         F.col("timestamp").alias("last_action"))]
    stacked = parts[0]
    for part in parts[1:]:
        stacked = stacked.unionByName(part, allowMissingColumns=True)
    return stacked.where("telefone <> ''").groupBy("telefone").agg(
        F.sum("invoices").alias("invoices"), F.sum("owed").alias("owed"), F.sum("overdue").alias("overdue"),
        F.max("status_crm").alias("status_crm"), F.max("last_purchase").alias("last_purchase"),
        F.sum("actions").alias("actions"), F.max("last_action").alias("last_action"))


def customer_overview(customers: DataFrame, facts: DataFrame) -> DataFrame:
    """Every customer with the facts known of their phone (see ``phone_facts``).

    Read ``facts`` from a written table: Spark can then split the join where
    many customers share one phone.
    """
    keyed = with_clean_phone(customers.select("id", "nome_completo", "whatsapp"), "whatsapp")
    return keyed.join(facts, "telefone", "left").select(
        "id", "nome_completo", "telefone", F.coalesce("invoices", F.lit(0)).cast("bigint").alias("invoices"),
        F.coalesce("owed", F.lit(0.0)).alias("owed"), F.coalesce("overdue", F.lit(0.0)).alias("overdue"),
        F.coalesce("status_crm", F.lit("")).alias("status_crm"), "last_purchase",
        F.coalesce("actions", F.lit(0)).cast("bigint").alias("actions"), "last_action")


def person_key(cpf: Column, row_id: Column) -> Column:
    """The 11 digits of a usable CPF, else a key of the row's own."""
    digits = F.regexp_replace(cpf, "[^0-9]", "")
    usable = (F.length(digits) == 11) & ~digits.rlike(r"^(\d)\1*$")
    return F.when(usable, digits).otherwise(F.concat(F.lit("#"), row_id))


def consolidate_customers(customers: DataFrame) -> DataFrame:
    """One record per person, with ``merged``, the number of rows it was made of.

    Rows whose CPFs hold the same 11 digits are one person. The lowest id stays;
    each other column comes from the lowest id that has a text in it. Consent
    counts if any row gives it, and the earliest creation time stays.
    """
    own = {"id": F.min("id"), "lgpd_consent": F.max("lgpd_consent"), "created_at": F.min("created_at")}

    def first_filled(name: str) -> Column:
        value = F.struct("id", F.col(name).alias("v"))
        filled = F.min(F.when(F.col(name) != "", value))
        # Without any text, '' or NULL as the lowest id has it.
        return F.when(filled.isNotNull(), filled["v"]).otherwise(F.min(value)["v"])

    keyed = customers.withColumn("__person", person_key(F.col("cpf"), F.col("id")))
    return keyed.groupBy("__person").agg(
        *[(own[c] if c in own else first_filled(c)).alias(c) for c in customers.columns],
        F.count(F.lit(1)).alias("merged")).drop("__person")


def kept_customer_ids(customers: DataFrame, consolidated: DataFrame) -> DataFrame:
    """``old_id`` of every customer row and ``id``, the one its person kept."""
    kept = consolidated.select("id", person_key(F.col("cpf"), F.col("id")).alias("__person"))
    rows = customers.select(F.col("id").alias("old_id"), person_key(F.col("cpf"), F.col("id")).alias("__person"))
    return rows.join(kept, "__person").select("old_id", "id")
