SELECT * FROM medical_events
