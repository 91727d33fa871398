"""Reading raw deliveries and lookups, and writing tables in chosen layouts."""
