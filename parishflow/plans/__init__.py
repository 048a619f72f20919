"""Jobs: compose operators over a folder of tables, one function per job."""
