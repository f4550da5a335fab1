"""The queries. Each public query is a function of ``(spark, folder)`` that
reads the loaded tables under ``folder`` and returns a lazy DataFrame; most
also have a DataFrame-level form for use on other inputs."""
