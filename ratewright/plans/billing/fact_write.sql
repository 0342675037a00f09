SELECT * FROM $shipment_revenue
