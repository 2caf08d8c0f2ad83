"""Table schemas, field lists and the verbatim texts the imports record."""

from __future__ import annotations

from pyspark.sql import types as T

# The twelve content fields of a count line, in file order.
CONTENT_FIELDS = (
    "match_mode", "product_code", "variant_code", "external_code", "barcode",
    "description", "count_date", "company", "location", "lot", "quantity", "unit_cost",
)

# Identity of a landed line: the file, its line number and when that copy landed.
LINE_ID = ("file_name", "line_no", "received_ts")

# Header of a count file, in the same order as CONTENT_FIELDS.
FILE_HEADER = (
    "Condicao", "Codigo_Produto", "Codigo_Produto_Derivado", "Codigo_Produto_Externo",
    "Codigo_Barras", "Descricao", "Data_Balanco", "Empresa", "Local_Estoque", "Lote",
    "Quantidade", "Custo_Unitario",
)

COUNT_LINES_SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()),
     T.StructField("line_no", T.LongType()),
     T.StructField("received_ts", T.TimestampType())]
    + [T.StructField(c, T.StringType()) for c in CONTENT_FIELDS])

MATCH_MODES = ("CPD", "CPE", "CBA", "CCO")

QTY = T.DecimalType(12, 3)
COST = T.DecimalType(15, 6)
POLICY_COST = T.DecimalType(31, 7)
LENIENT_QTY = T.DecimalType(14, 3)
LENIENT_COST = T.DecimalType(14, 2)

# Stage messages of the strict import, in rule order within each stage.
MSG_COMPANY = "Dado em Empresa invalido"
MSG_LOCATION = "Dado em Local_Estoque invalido"
MSG_MODE = "Dado em Condicao invalido"
MSG_COST = "Dado em Custo_Unitario invalido"
MSG_QUANTITY = "Dado em Quantidade invalido"
MSG_DATE = "Dado em Data_Balanco invalido"
MSG_LOT_GIVEN = "Rotina de importacao nao esta preparada para aceitar lotes"
MSG_PRODUCT_CODE = "Dado em Codigo_Produto invalido"
MSG_VARIANT_CODE = "Dado em Codigo_Produto_Derivado invalido"
MSG_EXTERNAL_CODE = "Dado em Codigo_Produto_Externo invalido"
MSG_BARCODE = "Dado em Codigo_Barras invalido"
MSG_NOT_FOUND = "Produto não localizado"
MSG_LOT_CONTROLLED = "Produto controla lote. Rotina de importacao nao esta preparada para aceitar lotes"
NOTE_POLICY_COST = "Produto sem custo, assumiu o custo do cadastro"
NOTE_DEFAULT_COST = "Produto sem custo, assumiu R$ 1.00"

# Step names of the strict import, stage by stage ("validador" is spelled as recorded).
STEP_KEYS = "Data validator 1"
STEP_RULES = "Data validador 2"
STEP_CODES = {"CPD": "CPD Data validator", "CPE": "CPE Data validator",
              "CBA": "CBA Data validator", "CCO": "CCO Data validator"}
STEP_PRODUCT = "Filter produto"
STEP_LOT = "Filter controla lote"
STEP_OUTPUT = "Table output"

# Messages and step names of the lenient import, in the order they accumulate.
LENIENT_NOT_FOUND = ("atualizar_mapeamentos", "Produto não localizado")
LENIENT_COMPANY = ("ajusta_empresa", "Empresa não existe no sistema!")
LENIENT_LOCATION = ("ajusta_local_estoque", "Local de estoque não existe no sistema para a empresa!")
LENIENT_QUANTITY = ("ajusta_qtd", "Quantidade Inválida!")
LENIENT_DATE = ("ajustar_datas", "Data inválida!")
LENIENT_COST_NOTE = "Custo alterado para o custo do produto no sistema."
LENIENT_USER_ID = 2
LENIENT_FACT_DESCRIPTION = "ORIGINÁRIO DE CONVERSAO PY"

# Mapping notes of the lenient import.
NOTE_CPD_OK = "Mapeado via CPD - IDs diretos - Validação OK"
NOTE_CPD_MISS = "Mapeado via CPD - IDs diretos - ERRO: IDs não encontrados"
NOTE_CPE = "Mapeado via CPE - Prod: "
NOTE_CBA = "Mapeado via CBA - Cód.Barras: "
NOTE_CCO_PRODUCT = "Mapeado via CCO - Prod: "
NOTE_CCO_VARIANT = ", Deriv: "

# Text that the lenient reader treats as a missing value (the pandas CSV NA markers).
LENIENT_NA_MARKERS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Limits of the strict business rules and of the fact table.
MAX_COST = "999999999.999999"
MIN_QUANTITY = "0.001"
MAX_QUANTITY = "999999999.999"
INT32_MIN = -(2 ** 31)
INT32_MAX = 2 ** 31 - 1
AUDIT_FIELD_CHARS = 100
AUDIT_ERROR_CHARS = 500
MAX_LEGACY_CODE_CHARS = 100
DEFAULT_LOT = "GERAL"
MAX_LOT_CHARS = 30
SEED_BARCODE_OFFSET = 222222222
SEED_SHORT_DESCRIPTION = "PRODUTO_GENERICO"
