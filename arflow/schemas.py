"""Table schemas, enumerations and default message texts."""

from __future__ import annotations

from pyspark.sql.types import (BooleanType, LongType, StringType, StructField, StructType,
                               TimestampNTZType)

# Collection buckets, in display order.
BUCKETS = ["lembrete", "hoje", "atraso_leve", "atraso_grave"]

# Days to due date that bound the buckets: reminders up to 3 days ahead,
# "slightly late" down to 15 days past due.
REMINDER_DAYS = 3
SLIGHTLY_LATE_DAYS = 15

# Funnel campaign codes and the stage label each one stores.
FUNNEL_STAGES = [
    ("aquisicao", "1 - Aquisição"),
    ("nutricao", "2 - Nutrição"),
    ("oferta", "3 - Oferta"),
    ("posvenda", "4 - Pós-venda"),
    ("recuperacao", "5 - Recuperação"),
    ("aniversario", "Especial - Aniversário"),
]
CAMPAIGN_CODES = [code for code, _ in FUNNEL_STAGES]
NO_APPROACH = "Nenhuma abordagem registrada"

# Audit action types.
ACTION_MESSAGE = "MENSAGEM WHATSAPP"
ACTION_NOTE = "OBSERVACAO SALVA"
ACTION_CRM_MESSAGE = "CRM WHATSAPP"
ACTION_CRM_NOTE = "OBSERVACAO SALVA (CRM)"
ACTION_NEW_CUSTOMER = "NOVO CLIENTE"
ACTION_EDIT_CUSTOMER = "EDIÇÃO DE CLIENTE"
ACTION_SETTINGS = "CONFIGURACOES"
ACTION_SYSTEM = "SISTEMA"
SYSTEM_USER = "Sistema"

# Default texts used when a template setting is absent or NULL.
DEFAULT_BUCKET_TEMPLATE = "{nome}, sua fatura de R$ {valor} com vencimento em {vencimento} está em aberto."
DEFAULT_CAMPAIGN_TEMPLATE = "Olá {nome}!"
DEFAULT_CONSENT_TEXT = ""

# The settings keys the application knows, with the fields each may use.
BUCKET_FIELDS = ["nome", "valor", "vencimento"]
CAMPAIGN_FIELDS = ["nome", "ultcompra", "nascimento"]
KNOWN_SETTINGS = (
    [f"msg_{b}" for b in BUCKETS]
    + [f"crm_msg_{c}" for c in CAMPAIGN_CODES]
    + ["promo_lgpd_text"]
)


def default_setting(key: str) -> str:
    if key.startswith("msg_"):
        return DEFAULT_BUCKET_TEMPLATE
    if key.startswith("crm_msg_"):
        return DEFAULT_CAMPAIGN_TEMPLATE
    return DEFAULT_CONSENT_TEXT


def allowed_fields(key: str) -> list[str]:
    if key.startswith("msg_"):
        return BUCKET_FIELDS
    if key.startswith("crm_msg_"):
        return CAMPAIGN_FIELDS
    return []


CUSTOMER_PROFILE_FIELDS = [
    "email", "cep", "bairro", "cidade", "estado", "numero", "complemento", "data_nascimento",
    "profissao", "como_conheceu", "preferencias", "historico_compras", "objetivo_compra",
    "desafios", "orcamento", "restricoes_entrega",
]
# The 21 fields a customer form replaces.
CUSTOMER_FORM_FIELDS = ["nome_completo", "cpf", "whatsapp", "endereco", "outros_dados"] + \
    CUSTOMER_PROFILE_FIELDS

CUSTOMERS_SCHEMA = StructType(
    [StructField("id", LongType()), StructField("nome_completo", StringType()),
     StructField("cpf", StringType()), StructField("whatsapp", StringType()),
     StructField("endereco", StringType()), StructField("outros_dados", StringType()),
     StructField("lgpd_consent", BooleanType()), StructField("assigned_to", StringType())]
    + [StructField(c, StringType()) for c in CUSTOMER_PROFILE_FIELDS]
    + [StructField("created_at", TimestampNTZType())]
)

CLIENT_DATA_SCHEMA = StructType([
    StructField("id", LongType()), StructField("telefone", StringType()),
    StructField("data_vencimento", StringType()), StructField("observacao", StringType()),
    StructField("is_sent", BooleanType()), StructField("last_updated", TimestampNTZType()),
])

CRM_DATA_SCHEMA = StructType([
    StructField("telefone", StringType()), StructField("status_crm", StringType()),
    StructField("observacao", StringType()), StructField("last_updated", TimestampNTZType()),
])

ACTION_LOGS_SCHEMA = StructType([
    StructField("id", LongType()), StructField("timestamp", TimestampNTZType()),
    StructField("action_type", StringType()), StructField("details", StringType()),
    StructField("client_phone", StringType()), StructField("client_name", StringType()),
    StructField("username", StringType()),
])

CHANGE_REQUESTS_SCHEMA = StructType([
    StructField("seq", LongType()), StructField("received_at", TimestampNTZType()),
    StructField("username", StringType()), StructField("endpoint", StringType()),
    StructField("payload", StringType()),
])
