"""Data quality reports for the files, the topic, the stored table and the devices."""
