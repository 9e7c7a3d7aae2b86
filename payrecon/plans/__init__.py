"""The named report jobs. Each module holds the DataFrame logic and, where SQL can state
the result, a DuckDB-dialect SQL text of the same query used by the tests as an
independent check."""
