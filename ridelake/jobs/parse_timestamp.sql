-- needs: ephemeral_drivers
-- Second-precision driver update text parsed back to instants.
SELECT driver_id, updated_at, CAST(updated_at AS TIMESTAMP) AS updated_at_ts FROM ephemeral_drivers
