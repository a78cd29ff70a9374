"""Status and kind constants used by the workspace service. Spelling matters: values are always compared exactly."""

QUEUED = "Queued"
IN_PROGRESS = "InProgress"
CANCELLING = "Cancelling"
CANCELLED = "Cancelled"
FAILED = "Failed"
SUCCEEDED = "Succeeded"
SKIPPED = "Skipped"

# Run statuses in lifecycle order. When two records have the same update time, the later status counts as newer.
STATUS_PROGRESSION = (QUEUED, IN_PROGRESS, CANCELLING, CANCELLED, FAILED, SUCCEEDED)
ACTIVE_STATUSES = (QUEUED, IN_PROGRESS, CANCELLING)
RUNNING_STATUSES = (IN_PROGRESS, CANCELLING)
FINISHED_STATUSES = (CANCELLED, FAILED, SUCCEEDED)

PIPELINES = "pipelines"
NOTEBOOKS = "notebooks"
SQL_SCRIPTS = "sqlScripts"
DATASETS = "datasets"
LINKED_SERVICES = "linkedServices"
TRIGGERS = "triggers"

# Artifact kinds that workflows are built from; catalog counts and searches cover these.
COMPONENT_KINDS = (NOTEBOOKS, SQL_SCRIPTS, DATASETS, LINKED_SERVICES)
# Artifact kinds that the service can list.
LISTED_KINDS = (PIPELINES, *COMPONENT_KINDS)

SPARK_POOLS = "sparkPools"
SQL_POOLS = "sqlPools"
RUNTIMES = "integrationRuntimes"
RESOURCE_KINDS = (SPARK_POOLS, SQL_POOLS, RUNTIMES)

# Key columns that identify an artifact or a compute resource.
ARTIFACT_KEY = ["kind", "name"]
