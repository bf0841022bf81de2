"""Writers: message store, text archive, console and database tables."""
