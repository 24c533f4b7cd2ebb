"""Reading and writing data: typed tables, file formats and warehouse tables."""
