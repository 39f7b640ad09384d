"""ETL jobs that load readings from landed files into the warehouse."""
