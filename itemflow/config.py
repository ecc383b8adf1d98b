"""Defaults shared by the jobs."""

# Similarity at or above which a catalog entry is taken as the same item.
DEFAULT_THRESHOLD = 0.9

# File extensions (lower case, without the dot) that the intake reads.
MONITORED_EXTENSIONS = ("pdf", "jpg", "jpeg", "png")
PDF_EXTENSIONS = ("pdf",)
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png")

# Embedding model whose vectors the catalog holds, and their length.
EMBEDDING_MODEL = "embed-v2"
EMBEDDING_DIMENSION = 64

# Distances are rounded to this many decimal places before they are compared.
DISTANCE_DECIMALS = 6

# Extraction methods written to the item table.
METHOD_CATALOG = "VECTORSTORE"
METHOD_MODEL = "LLM"

# Text methods of extract_text.
TEXT_PDF = "pdf_text"
TEXT_OCR = "ocr"
TEXT_FAILED = "failed"

# File age limit of a stream that takes late files of any age.
NO_FILE_AGE_LIMIT = "36500d"
