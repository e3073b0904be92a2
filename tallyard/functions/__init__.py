"""Column expressions shared by all domains. They run entirely in the JVM, with no Python UDFs."""
