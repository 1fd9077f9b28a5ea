"""Well-known identifiers in the governed data, and defaults for the built-in jobs."""

ALL_STAFF = "account users"
ADMINISTRATORS = "ADMIN"
DATA_ENGINEERS = "dataengineers"
ANALYST_GROUP_PREFIX = "ANALYST_"

ALL_PRIVILEGES = "ALL PRIVILEGES"

AUDIT_DATABASE = "audit_log"
CATALOG_SERVICE = "datacatalog"
TABLE_REQUEST = "generateTemporaryTableCredential"
PATH_REQUEST = "openExternalPath"
SERVICE_ACCOUNT = "service"

CUSTOMER_DATABASE = "core.acl"
CUSTOMER_TABLE = f"{CUSTOMER_DATABASE}.customers"
DEFAULT_READER = "lead.analyst@corp.example"

HOME_FOLDERS = "/Users/"
