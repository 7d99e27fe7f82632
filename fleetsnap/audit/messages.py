"""String constants for audit messages.

Existing audit tables and console logs contain these exact strings, including the misspelling, and reports match on
them.
"""

EXPORT = "EXPORT"
IMPORT = "IMPORT"

# Export messages have the format "NAME : TEXT" or "NAME : TAG : TEXT -> LOCATION".
SEPARATOR = " : "
ARROW = "->"
MANIFEST_TAG = "JSON_EXPORT"
LIBRARY_TAG = "LIBRARY_EXPORT"
EXPORT_STARTED = "Export of Libraries Started"
MANIFEST_SAVED_PREFIX = "Json Exported to"
FILE_COPIED = "Library Exported"
FILE_COPIED_PREFIX = "Library Exported to"
COPY_FAILED = "Library Export Failed"
COPY_FAILED_PREFIX = "Library Export Failed becuase of"
LIBRARY_FAILED = "Export of Jar Failed"
LIBRARY_FAILED_PREFIX = "Export of Jar Failed with reason:"
EXPORT_FINISHED = "Export of Libraries Finished"
EXPORT_PATH_PREFIX = "Exported to -> "

# Import messages have the format "IMPORT_LOCATION : TYPE->LOCATION" or "N/TOTAL have installed".
RESTORE_STARTED = "INSTALLATION STARTED"
LOCATION_TAG = "IMPORT_LOCATION"
INSTALLED_COUNT_SUFFIX = "have installed"
FAILED_COUNT_SUFFIX = "have failed"
INSTALL_COMPLETED = "COMPLETED"
IMPORT_FINISHED = "Import Activity Finished"

# Values of the type column. Rows for restored files use the library kind instead.
MANIFEST_TYPE = "JSON"
LIBRARY_TYPE = "LIBRARY"
REPOSITORY_TYPE = "REMOTE_REPO"
