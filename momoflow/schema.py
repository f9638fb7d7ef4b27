"""Column names, status labels, missing-value tokens and other fixed values of
the transaction data contract.  Column names stay in French, as the operators
deliver them."""

from __future__ import annotations

from pyspark.sql import types as T

# Status values that count, exactly as delivered (precomposed Unicode).
SUCCESS = "Succès"
FAILURE = "Échec"
PENDING = "En attente"
KNOWN_STATUSES = (SUCCESS, FAILURE, PENDING)

# Defaults written by the cleaning step.
UNKNOWN_ZONE = "Inconnu"
NO_AGENT = "SANS_AGENT"

# Text tokens read as missing values, besides the empty string.
NULL_TOKENS = ("NA", "N/A", "null", "NULL", "nan", "NaN", "None", "#N/A", "n/a", "<NA>")

# French month names for months 1 to 12.
MONTH_NAMES_FR = (
    "Janvier", "Février", "Mars", "Avril", "Mai", "Juin",
    "Juillet", "Août", "Septembre", "Octobre", "Novembre", "Décembre",
)

# Columns a landed file must carry, and the optional ones we know.
REQUIRED_COLUMNS = (
    "id_transaction", "date_heure", "operateur", "montant_fcfa", "frais_fcfa",
    "zone_expediteur", "zone_beneficiaire", "id_agent", "statut",
)
OPTIONAL_COLUMNS = ("canal", "type_operation", "num_client_masque", "libelle", "devise")
FILE_COLUMNS = REQUIRED_COLUMNS + OPTIONAL_COLUMNS

# Raw layer: every file field stays text, plus the file name and arrival time.
RAW_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in FILE_COLUMNS]
    + [T.StructField("fichier", T.StringType()), T.StructField("recu_le", T.TimestampNTZType())]
)
RAW_COLUMNS = tuple(f.name for f in RAW_SCHEMA.fields)

# Columns the cleaning step derives, in order.
DERIVED_COLUMNS = ("heure", "mois", "est_weekend", "montant_net_fcfa", "taux_frais_pct", "inter_ville")

# Warehouse transaction table, as the daily load appends it.
WAREHOUSE_SCHEMA = T.StructType([
    T.StructField("id_transaction", T.StringType()),
    T.StructField("date_heure", T.TimestampNTZType()),
    T.StructField("operateur", T.StringType()),
    T.StructField("montant_fcfa", T.LongType()),
    T.StructField("frais_fcfa", T.LongType()),
    T.StructField("zone_expediteur", T.StringType()),
    T.StructField("zone_beneficiaire", T.StringType()),
    T.StructField("id_agent", T.StringType()),
    T.StructField("statut", T.StringType()),
    T.StructField("heure", T.IntegerType()),
    T.StructField("mois", T.IntegerType()),
    T.StructField("est_weekend", T.BooleanType()),
    T.StructField("montant_net_fcfa", T.LongType()),
    T.StructField("taux_frais_pct", T.DoubleType()),
    T.StructField("inter_ville", T.IntegerType()),
    T.StructField("id_chargement", T.LongType()),
    T.StructField("charge_le", T.TimestampNTZType()),
])
WAREHOUSE_COLUMNS = tuple(f.name for f in WAREHOUSE_SCHEMA.fields)

# Lateness, in hours, after which a row counts as late for event-time work.
LATE_HOURS = 48
