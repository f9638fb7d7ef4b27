"""Cleaning and enrichment of the raw transaction layer.

The raw layer holds every file field as text.  Cleaning maps missing-value
tokens to null, validates and types the amount, fee and event time, fills the
defaults and derives six columns.  A row is kept unless its amount is missing,
not integer text, or not above zero, or its event time is present but not a
valid time; such rows go to a quarantine with the reason.

Everything here is a narrow transformation: no shuffle, one code-generated
stage, so it scales with the number of input splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from momoflow import schema as S
from momoflow.functions import cleaning as C
from momoflow.functions.rounding import fee_rate_pct

REASON = "motif"
_AMOUNT = "__montant"
_TS = "__date_heure"


def _string_columns(df: DataFrame) -> list[str]:
    return [f.name for f in df.schema.fields if isinstance(f.dataType, T.StringType)]


def _require(df: DataFrame, cols) -> None:
    missing = [c for c in cols if c not in df.columns]
    if missing:
        raise ValueError(f"missing required columns: {missing}")


def with_reason(raw: DataFrame) -> DataFrame:
    """Raw rows, unchanged, with the parsed amount and event time in helper
    columns and ``motif``: why the row is dropped, or null if it is kept.

    Reasons, first match wins: ``montant_manquant``, ``montant_invalide``,
    ``montant_non_positif``, ``horodatage_invalide``.
    """
    _require(raw, S.REQUIRED_COLUMNS)
    amount_text = C.null_token(F.col("montant_fcfa"))
    amount = C.amount_value(amount_text)
    ts_text = C.null_token(F.col("date_heure"))
    ts = C.timestamp_value(ts_text)
    reason = (
        F.when(amount_text.isNull(), F.lit("montant_manquant"))
        .when(amount.isNull(), F.lit("montant_invalide"))
        .when(amount <= 0, F.lit("montant_non_positif"))
        .when(ts_text.isNotNull() & ts.isNull(), F.lit("horodatage_invalide"))
    )
    return raw.withColumns({_AMOUNT: amount, _TS: ts}).withColumn(REASON, reason)


def _enriched_projection(df: DataFrame) -> list[Column]:
    text = set(_string_columns(df))

    def value(c: str) -> Column:
        return C.null_token(F.col(c)) if c in text else F.col(c)

    ts = F.col(_TS)
    amount = F.col(_AMOUNT)
    fee = C.fee_value(value("frais_fcfa"))
    recipient = F.coalesce(value("zone_beneficiaire"), F.lit(S.UNKNOWN_ZONE))
    typed = {
        "date_heure": ts,
        "montant_fcfa": amount,
        "frais_fcfa": fee,
        "zone_beneficiaire": recipient,
        "id_agent": F.coalesce(value("id_agent"), F.lit(S.NO_AGENT)),
    }
    hidden = {_AMOUNT, _TS, REASON}
    base = [(typed[c] if c in typed else value(c)).alias(c) for c in df.columns if c not in hidden]
    derived = [
        F.hour(ts).cast("int").alias("heure"),
        F.month(ts).cast("int").alias("mois"),
        C.is_weekend(ts).alias("est_weekend"),
        (amount - fee).alias("montant_net_fcfa"),
        fee_rate_pct(fee, amount).alias("taux_frais_pct"),
        F.when(value("zone_expediteur") == recipient, 0).otherwise(1).cast("int").alias("inter_ville"),
    ]
    return base + derived


def clean_and_enrich(raw: DataFrame) -> DataFrame:
    """Clean rows of a raw layer, repeats kept, with the six derived columns:
    ``heure``, ``mois``, ``est_weekend``, ``montant_net_fcfa``,
    ``taux_frais_pct`` and ``inter_ville``.  Other columns pass through."""
    df = with_reason(raw)
    return df.filter(F.col(REASON).isNull()).select(_enriched_projection(df))


def quarantine(raw: DataFrame) -> DataFrame:
    """Raw rows the cleaning drops, as received, with the reason in ``motif``."""
    df = with_reason(raw)
    return df.filter(F.col(REASON).isNotNull()).select(*raw.columns, REASON)


def _tok(c: str) -> str:
    tokens = ", ".join("'" + t + "'" for t in ("",) + S.NULL_TOKENS)
    return f"CASE WHEN {c} IN ({tokens}) THEN NULL ELSE {c} END AS {c}"


_RAW_TEXT = [c for c in S.RAW_COLUMNS if c != "recu_le"]

# Clean rows of txn_raw in DuckDB SQL: the same rules as clean_and_enrich,
# written independently for use as a test oracle.
CLEAN_ROWS_SQL = f"""
WITH tok AS (
  SELECT {", ".join(_tok(c) for c in _RAW_TEXT)}, recu_le FROM txn_raw
), parsed AS (
  SELECT *,
    CASE WHEN regexp_full_match(montant_fcfa, '-?[0-9]+(\\.0)?')
         THEN TRY_CAST(regexp_replace(montant_fcfa, '\\.0$', '') AS BIGINT) END AS m,
    CASE WHEN regexp_full_match(date_heure, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}([ T][0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}| [0-9]{{2}}:[0-9]{{2}})')
         THEN COALESCE(TRY_STRPTIME(replace(date_heure, 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                       TRY_STRPTIME(date_heure, '%Y-%m-%d %H:%M')) END AS ts,
    COALESCE(CASE WHEN regexp_full_match(frais_fcfa, '-?[0-9]+(\\.[0-9]+)?')
                  THEN TRY_CAST(regexp_extract(frais_fcfa, '^(-?[0-9]+)', 1) AS BIGINT) END, 0) AS fee
  FROM tok
), kept AS (
  SELECT * FROM parsed WHERE m > 0 AND (date_heure IS NULL OR ts IS NOT NULL)
)
SELECT id_transaction, ts AS date_heure, operateur, m AS montant_fcfa, fee AS frais_fcfa,
  zone_expediteur, COALESCE(zone_beneficiaire, 'Inconnu') AS zone_beneficiaire,
  COALESCE(id_agent, 'SANS_AGENT') AS id_agent, statut, canal, type_operation,
  num_client_masque, libelle, devise, fichier, recu_le,
  CAST(hour(ts) AS INTEGER) AS heure, CAST(month(ts) AS INTEGER) AS mois,
  COALESCE(isodow(ts) >= 6, false) AS est_weekend,
  m - fee AS montant_net_fcfa,
  round_even(CAST(fee AS DOUBLE) / CAST(m AS DOUBLE) * 100.0 * 100.0, 0) / 100.0 AS taux_frais_pct,
  CASE WHEN zone_expediteur = COALESCE(zone_beneficiaire, 'Inconnu') THEN 0 ELSE 1 END AS inter_ville
FROM kept
"""

_TS_SQL_PATTERN = "[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{2}:[0-9]{2}:[0-9]{2}| [0-9]{2}:[0-9]{2})"
_TOKENS_SQL = ", ".join("'" + t + "'" for t in ("",) + S.NULL_TOKENS)

# Raw rows of txn_raw that the cleaning drops, as received, with the reason,
# in DuckDB SQL: a test oracle for quarantine().
QUARANTINE_ROWS_SQL = f"""
WITH p AS (
  SELECT r.*,
    CASE WHEN montant_fcfa IN ({_TOKENS_SQL}) THEN NULL ELSE montant_fcfa END AS mt,
    CASE WHEN date_heure IN ({_TOKENS_SQL}) THEN NULL ELSE date_heure END AS dt
  FROM txn_raw r
), q AS (
  SELECT *,
    CASE WHEN regexp_full_match(mt, '-?[0-9]+(\\.0)?')
         THEN TRY_CAST(regexp_replace(mt, '\\.0$', '') AS BIGINT) END AS m,
    CASE WHEN regexp_full_match(dt, '{_TS_SQL_PATTERN}')
         THEN COALESCE(TRY_STRPTIME(replace(dt, 'T', ' '), '%Y-%m-%d %H:%M:%S'),
                       TRY_STRPTIME(dt, '%Y-%m-%d %H:%M')) END AS ts
  FROM p
)
SELECT {", ".join(S.RAW_COLUMNS)},
  CASE WHEN mt IS NULL THEN 'montant_manquant' WHEN m IS NULL THEN 'montant_invalide'
       WHEN m <= 0 THEN 'montant_non_positif' ELSE 'horodatage_invalide' END AS motif
FROM q WHERE NOT COALESCE(m > 0 AND (dt IS NULL OR ts IS NOT NULL), false)
"""
