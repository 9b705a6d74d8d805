-- Player rows of the raw log table, computed independently in DuckDB SQL:
-- one row per players element with every measure and label, before the two
-- drop expectations.  Rounding is half-up on the shortest decimal text of a
-- double, which is how Spark's round() behaves.
WITH exploded AS (
    SELECT l.source_file, l.eiLogID, l.timeStartStd, l.durationMS,
           i AS player_index, l.players[i + 1] AS p
    FROM (SELECT *, unnest(range(len(players))) AS i FROM combat_logs) l
),
parsed AS (
    SELECT *,
        CASE WHEN regexp_full_match(timeStartStd, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2} [+-]\d{2}(:\d{2})?')
               OR regexp_full_match(timeStartStd, '\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}[+-]\d{2}:\d{2}')
             THEN try_strptime(substr(timeStartStd, 1, 10) || ' ' || substr(timeStartStd, 12, 8), '%Y-%m-%d %H:%M:%S')
                  - (CASE WHEN regexp_extract(timeStartStd, '([+-])(\d{2})(:(\d{2}))?$', 1) = '-' THEN -1 ELSE 1 END)
                    * (CAST(regexp_extract(timeStartStd, '([+-])(\d{2})(:(\d{2}))?$', 2) AS INTEGER) * 60
                       + COALESCE(TRY_CAST(NULLIF(regexp_extract(timeStartStd, '([+-])(\d{2})(:(\d{2}))?$', 4), '') AS INTEGER), 0))
                    * INTERVAL 1 MINUTE
        END AS encounter_time
    FROM exploded
),
bound AS (
    SELECT source_file, player_index, eiLogID AS encounter_id,
        CASE WHEN encounter_time IS NOT NULL THEN CAST(substr(timeStartStd, 1, 10) AS DATE) END AS encounter_date,
        encounter_time,
        durationMS / 60000.0 AS encounter_duration_minutes,
        durationMS / 1000.0 AS seconds,
        p.account AS player_account, p.name AS player_name, p.profession AS profession, p."group" AS squad_group,
        list_filter(p.buffUptimes, lambda x: x.id = 1122)[1].buffData[1] AS b_stability,
        list_filter(p.buffUptimes, lambda x: x.id = 26980)[1].buffData[1] AS b_resistance,
        list_filter(p.buffUptimes, lambda x: x.id = 743)[1].buffData[1] AS b_aegis,
        list_filter(p.buffUptimes, lambda x: x.id = 1187)[1].buffData[1] AS b_quickness,
        list_filter(p.buffUptimes, lambda x: x.id = 740)[1].buffData[1] AS b_might,
        p.defenses[1] AS d, p.dpsAll[1] AS a, p.dpsTargets[1][1].damage AS target_damage
    FROM parsed
),
measured AS (
    SELECT source_file, player_index, encounter_id, encounter_date, encounter_time, encounter_duration_minutes,
        player_account, player_name, profession, squad_group,
        CAST(round(CAST(CAST(COALESCE(b_stability.uptime, 0.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS stability_uptime,
        CAST(round(CAST(CAST(COALESCE(b_stability.presence, 0.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS stability_generation,
        CAST(round(CAST(CAST(COALESCE(b_resistance.uptime, 0.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS resistance_uptime,
        CAST(round(CAST(CAST(COALESCE(b_resistance.presence, 0.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS resistance_generation,
        CAST(round(CAST(CAST(COALESCE(b_aegis.uptime, 0.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS aegis_uptime,
        CAST(round(CAST(CAST(COALESCE(b_aegis.presence, 0.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS aegis_generation,
        CAST(round(CAST(CAST(COALESCE(b_quickness.uptime, 0.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS quickness_uptime,
        CAST(round(CAST(CAST(COALESCE(b_quickness.presence, 0.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS quickness_generation,
        CAST(round(CAST(CAST(COALESCE(b_might.uptime, 0.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS might_uptime,
        CAST(round(CAST(CAST(COALESCE(b_might.presence, 0.0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS might_generation,
        d.conditionCleanses AS conditions_cleansed,
        CAST(round(CAST(CAST(d.conditionCleanses / NULLIF(seconds, 0) * 60 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS cleanses_per_minute,
        CAST(round(CAST(CAST(d.conditionCleansesTime / 1000.0 * 500 AS VARCHAR) AS DECIMAL(38,18)), 0) AS DOUBLE) AS damage_prevented,
        a.damage AS damage_dealt, a.powerDamage AS power_damage, a.condiDamage AS condi_damage, a.dps AS dps,
        target_damage,
        d.downCount AS downs, d.deadCount AS deaths, d.damageTaken AS damage_taken,
        a.actorBreakbarDamage AS breakbar_damage,
        CAST(round(CAST(CAST(a.actorBreakbarDamage / 150.0 AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS cc_seconds,
        CAST(round(CAST(CAST(CAST(a.damage - target_damage AS DOUBLE) / NULLIF(a.damage, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS cleave_pct,
        CAST(round(CAST(CAST(CAST(a.powerDamage AS DOUBLE) / NULLIF(a.damage, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS power_damage_pct,
        CAST(round(CAST(CAST(CAST(a.condiDamage AS DOUBLE) / NULLIF(a.damage, 0) * 100 AS VARCHAR) AS DECIMAL(38,18)), 1) AS DOUBLE) AS condi_damage_pct,
        CAST(round(CAST(CAST(CAST(a.damage AS DOUBLE) / NULLIF(d.damageTaken, 0) AS VARCHAR) AS DECIMAL(38,18)), 2) AS DOUBLE) AS survival_ratio
    FROM bound
)
SELECT *,
    CASE WHEN stability_generation > 10 THEN 'Stability Support'
         WHEN resistance_generation > 10 THEN 'Condi Support'
         WHEN quickness_generation > 20 THEN 'Quickness Support'
         WHEN might_generation > 15 THEN 'Might Support'
         WHEN cleanses_per_minute >= 15 THEN 'Elite Cleanser'
         WHEN cleave_pct > 50 THEN 'Cleave DPS'
         WHEN cc_seconds >= 8 THEN 'CC Specialist'
         ELSE 'DPS' END AS primary_role,
    CASE WHEN condi_damage_pct > 70 THEN 'Condi'
         WHEN power_damage_pct > 70 THEN 'Power'
         ELSE 'Hybrid' END AS build_type,
    CASE WHEN deaths < 0.5 THEN 'Elite Survivor'
         WHEN deaths < 1.0 THEN 'Strong Survivor'
         WHEN deaths < 2.0 THEN 'Average'
         ELSE 'High Risk' END AS survivability_tier
FROM measured
