"""Writers: exports, database landing, typed warehouse tables, clustered layout."""
