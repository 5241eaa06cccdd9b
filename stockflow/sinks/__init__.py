"""Writers: write-once snapshot store, partitioned tables, feeds and workbooks."""
